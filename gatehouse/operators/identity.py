"""Which customer ids belong to one person, by the emails that their records share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.components import connected_components
from gatehouse.operators.records import trimmed


def identity_groups(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id, customers, emails) for every non-NULL customer id.

    Ids are linked when any of their records hold the same email, ignoring case
    and surrounding white space; a group holds all ids that links connect and is
    named by its smallest id.  Every id of an email is linked to the smallest one
    only, so an email shared by many ids makes as many links, not all pairs.
    """
    held = (
        customers.filter(F.col("customer_id").isNotNull())
        .select("customer_id", F.lower(trimmed("email")).alias("email")).distinct()
    )
    with_email = held.filter(F.col("email").isNotNull())
    least = with_email.groupBy("email").agg(F.min("customer_id").alias("least_id"))
    links = with_email.join(least, "email").select(F.col("customer_id").alias("a"), F.col("least_id").alias("b"))
    found = connected_components(links)

    members = held.select("customer_id").distinct().join(found, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    emails = (
        least.join(found, F.col("least_id") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "least_id").alias("group_id")).agg(F.count(F.lit(1)).alias("emails"))
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("customers")).join(emails, "group_id", "left")
    return members.join(sizes, "group_id").select(
        "customer_id", "group_id", "customers", F.coalesce("emails", F.lit(0).cast("long")).alias("emails")
    )
