"""Customer records: current state, change history, conflicts and merges.

A customer's records are ordered by ``landed_at``, then source precedence
(crm < billing < support < partner_api < web_signup), then email, status,
name and created_at ascending with NULL first; the last one is the latest.
That order covers every column, so "the latest record" is always unique.

The latest record per customer is a ``max`` over a struct whose leading
fields are the ordering key.  ``max`` is an ordinary aggregate with a
map-side partial step, so a customer landing millions of times never has
all of its rows gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import rate, source_rank
from gatehouse.sources.tables import materialize

RECORD_COLUMNS = ("name", "email", "status", "created_at", "source", "landed_at")
CURRENT_COLUMNS = ("customer_id", *RECORD_COLUMNS, "records")


def record_order_key() -> Column:
    """Struct that sorts a customer's records oldest to latest (NULL first)."""
    return F.struct(
        F.col("landed_at").alias("k_landed"),
        source_rank("source").alias("k_rank"),
        F.col("source").alias("k_source"),
        F.col("email").alias("k_email"),
        F.col("status").alias("k_status"),
        F.col("name").alias("k_name"),
        F.col("created_at").alias("k_created"),
    )


def _latest_struct() -> Column:
    return F.max(F.struct(record_order_key().alias("key"), *[F.col(c) for c in RECORD_COLUMNS]))


def trimmed(c: str) -> Column:
    """A text column without surrounding spaces, tabs and line breaks; NULL if nothing is left."""
    return F.nullif(F.btrim(F.col(c), F.lit(" \t\r\n")), F.lit(""))


def cleaned(customers: DataFrame) -> DataFrame:
    """Distinct records with trimmed texts and lower-case email and status.

    Rows that name no customer are left out.  Nothing else is repaired, and
    records of one customer that differ in any column all stay.
    """
    return (
        customers.select(
            trimmed("customer_id").alias("customer_id"),
            trimmed("name").alias("name"),
            F.lower(trimmed("email")).alias("email"),
            F.lower(trimmed("status")).alias("status"),
            "created_at", "source", "landed_at",
        )
        .filter(F.col("customer_id").isNotNull())
        .distinct()
    )


def current_state(customers: DataFrame) -> DataFrame:
    """One row per non-NULL ``customer_id``: its latest record and ``records``."""
    latest = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_latest_struct().alias("latest"), F.count(F.lit(1)).alias("records"))
    )
    return latest.select("customer_id", *[F.col(f"latest.{c}").alias(c) for c in RECORD_COLUMNS], "records")


def merge_current(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge landed records into a current-state table (an upsert).

    ``incoming`` holds raw records; they are first reduced to one row per
    customer, so the merge shuffles at most one row per customer from each
    side.  A known customer is replaced only when the incoming record is
    later; ``records`` adds up.  The merge is associative, so merging batches
    one at a time or together gives the same table.
    """
    batch = current_state(incoming)
    if current is None:
        return batch
    both = current.select(*CURRENT_COLUMNS).unionByName(batch)
    merged = both.groupBy("customer_id").agg(
        _latest_struct().alias("latest"), F.sum("records").cast("bigint").alias("records")
    )
    return merged.select("customer_id", *[F.col(f"latest.{c}").alias(c) for c in RECORD_COLUMNS], "records")


def change_history(customers: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Versions of each customer's (name, email, status) as records land.

    Exact copies count once.  A version starts at a customer's first record
    and wherever name, email or status differ from the previous record
    (NULL equal to NULL).  Columns: ``customer_id, version, name, email,
    status, valid_from, valid_to``.

    The walk is sequential per customer, but a customer may land thousands of
    times, so records are only ever sorted within one landing batch (one
    ``landed_at``).  One summary row per (customer, batch) - its first and
    last values and the number of changes inside it - carries the walk from
    batch to batch; the per-customer window runs over those summaries, which
    number at most the landing batches, not the records.  With ``stage_path``
    the marked records, used twice, are written there once.
    """
    values = F.struct("name", "email", "status")
    records = (
        customers.filter(F.col("customer_id").isNotNull())
        .dropDuplicates()
        .select("customer_id", "landed_at", "name", "email", "status", record_order_key().alias("_key"))
    )
    in_batch = Window.partitionBy("customer_id", "landed_at").orderBy("_key")
    previous = F.lag(values).over(in_batch)
    marked = records.select(
        "*",
        previous.isNull().alias("_batch_first"),
        (previous.isNotNull() & ~previous.eqNullSafe(values)).alias("_inner_start"),
    )
    if stage_path is not None:
        marked = materialize(marked, stage_path)
    batches = marked.groupBy("customer_id", "landed_at").agg(
        F.min(F.struct("_key", values.alias("v"))).getField("v").alias("_first_values"),
        F.max(F.struct("_key", values.alias("v"))).getField("v").alias("_last_values"),
        F.count_if("_inner_start").alias("_inner_starts"),
    )
    by_customer = Window.partitionBy("customer_id").orderBy("landed_at")
    before = by_customer.rowsBetween(Window.unboundedPreceding, -1)
    # Seen from the end, later batches precede: a running value, not a frame per row.
    later = (
        Window.partitionBy("customer_id").orderBy(F.desc("landed_at")).rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_last = F.lag("_last_values").over(by_customer)
    batches = batches.withColumn(
        "_head_starts", prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first_values"))
    ).withColumn("_starts", F.col("_inner_starts") + F.col("_head_starts").cast("long"))
    batches = batches.select(
        F.col("customer_id").alias("_b_customer"),
        F.col("landed_at").alias("_b_landed"),
        "_head_starts",
        F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_starts_before"),
        F.last(F.when(F.col("_starts") > 0, F.col("landed_at")), ignorenulls=True).over(later).alias(
            "_next_start"
        ),
    )
    joined = marked.join(
        batches,
        (F.col("customer_id") == F.col("_b_customer")) & (F.col("landed_at") == F.col("_b_landed")),
    )
    starts = joined.filter((F.col("_batch_first") & F.col("_head_starts")) | F.col("_inner_start"))
    in_batch_starts = Window.partitionBy("customer_id", "landed_at").orderBy("_key")
    later_here = F.lead("_key").over(in_batch_starts).isNotNull()
    return starts.select(
        "customer_id",
        (F.col("_starts_before") + F.row_number().over(in_batch_starts)).cast("int").alias("version"),
        "name",
        "email",
        "status",
        F.col("landed_at").alias("valid_from"),
        F.when(later_here, F.col("landed_at")).otherwise(F.col("_next_start")).alias("valid_to"),
    )


def conflicts(customers: DataFrame) -> DataFrame:
    """Customers whose records hold more than one (name, email, status).

    Distinct counts treat NULL as a value of its own.  They run over each
    customer's distinct combinations, which are few, not over its records.
    Columns: ``customer_id, records, names, emails, statuses, first_landed,
    last_landed``.
    """

    def distinct_with_null(c: str) -> Column:
        return (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    per_customer = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "name", "email", "status")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("records").alias("records"),
            distinct_with_null("name").alias("names"),
            distinct_with_null("email").alias("emails"),
            distinct_with_null("status").alias("statuses"),
            F.count(F.lit(1)).alias("combos"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
    )
    return per_customer.filter(F.col("combos") > 1).drop("combos")


def source_agreement(customers: DataFrame) -> DataFrame:
    """How often two sources disagree on a customer they share.

    Only a source's latest record of a customer counts: the last by landed_at,
    then email, then status, NULL first.  One row per pair of sources with
    customers in common; NULL equals NULL and differs from any value.
    """
    latest = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "source")
        .agg(F.max(F.struct("landed_at", "email", "status")).alias("latest"))
    )
    a, b = latest.alias("a"), latest.alias("b")
    pairs = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.source") < F.col("b.source")))

    def differing(c: str) -> Column:
        return F.count_if(~F.col(f"a.latest.{c}").eqNullSafe(F.col(f"b.latest.{c}")))

    counted = pairs.groupBy(F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")).agg(
        F.count(F.lit(1)).alias("customers"),
        differing("email").alias("email_differs"),
        differing("status").alias("status_differs"),
    )
    return counted.select(
        "*",
        rate("email_differs", "customers").alias("email_rate"),
        rate("status_differs", "customers").alias("status_rate"),
    )
