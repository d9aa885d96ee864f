"""DataFrame-to-DataFrame building blocks.

``quality`` (checks and gates), ``profile`` (table profiles), ``features``
(per-user features), ``records`` (customer current state and history),
``clicks`` (delivery audits and traffic), ``sessions``, ``approx``
(sketches) and ``churn`` (labels and the classifier).
"""
