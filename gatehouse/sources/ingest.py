"""Landing customer records from several sources into one customer schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.sources.schemas import CUSTOMERS_RAW

SIGNUP_SOURCE = "web_signup"


def conform_signups(signups: DataFrame, source: str = SIGNUP_SOURCE) -> DataFrame:
    """Map the web sign-up feed onto the customer schema.

    Values are copied unchanged; the feed has no status, so it is NULL, and
    ``marketing_opt_in`` and ``referral_code`` are not carried.
    """
    return signups.select(
        F.col("customer_ref").alias("customer_id"),
        F.col("full_name").alias("name"),
        F.col("email_address").alias("email"),
        F.col("signed_up_at").alias("created_at"),
        F.lit(source).alias("source"),
        "landed_at",
    )


def conform_to_customers(df: DataFrame) -> DataFrame:
    """Any source with customer-named columns: missing ones become typed NULLs."""
    columns = []
    for field in CUSTOMERS_RAW.fields:
        if field.name in df.columns:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def combine_customer_sources(*sources: DataFrame) -> DataFrame:
    """Union sources by column name, filling what a source lacks with NULL.

    Rows are kept as they are - no trimming, case change or deduplication -
    so the row count is the sum of the inputs.
    """
    conformed = [conform_to_customers(s) for s in sources]
    combined = conformed[0]
    for other in conformed[1:]:
        combined = combined.unionByName(other, allowMissingColumns=True)
    return combined
