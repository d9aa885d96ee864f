"""gatehouse: data-quality gates and clickstream features on Spark.

The library validates landed customer records before they are published,
profiles raw tables, and turns raw click history into per-user features and a
churn model.  Every job is a plain function over Spark DataFrames:

* ``gatehouse.sources``   - declared schemas, readers, table storage, ingestion
* ``gatehouse.functions`` - column expressions shared by the jobs
* ``gatehouse.operators`` - DataFrame-to-DataFrame building blocks
* ``gatehouse.plans``     - scheduled jobs that read tables and write results
* ``gatehouse.streaming`` - Structured Streaming versions of the jobs
* ``gatehouse.session``   - session settings sized to the input
"""

__version__ = "0.1.0"
