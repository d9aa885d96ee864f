"""Scheduled jobs over the raw tables.

Each job is a function ``(spark, root, **params)``: ``root`` is the folder
holding the raw Parquet tables.  ``customers`` holds validation, publishing
and landing jobs; ``clicks`` the click-history audits and reports;
``features`` the feature-table jobs; ``churn`` the churn model jobs.
"""
