"""Customer audits on made-up records: status values, sources and sign-up matching."""

from datetime import datetime

from pyspark.sql import functions as F

from gatehouse.operators import profile
from gatehouse.plans import customers as jobs
from gatehouse.sources.ingest import combine_customer_sources, conform_signups
from gatehouse.sources.schemas import CUSTOMERS_RAW, SIGNUP_FEED

L = datetime(2024, 1, 1, 1, 5)


def records(spark, rows):
    """Made-up customer records: (id, status, source)."""
    full = [(cid, "N", f"{cid}@x.test", status, L, source, L) for cid, status, source in rows]
    return spark.createDataFrame(full, CUSTOMERS_RAW)


def test_status_values_compared_exactly_and_normalised(spark):
    df = records(spark, [("c1", "active", "crm"), ("c1", " Active ", "crm"), ("c2", "ACTIVE", "crm"), ("c3", None, "crm")])
    got = {r.status: (r.rows, r.customers, r.normalized) for r in profile.status_value_audit(df).collect()}
    assert got == {"active": (1, 1, "active"), " Active ": (1, 1, "active"), "ACTIVE": (1, 1, "active"), None: (1, 1, None)}


def test_signups_conform_to_the_customer_schema(spark):
    # made-up sign-up rows, one re-sent with a leading space in its reference
    signups = spark.createDataFrame(
        [("cust_1", "Ann", None, L, True, "REF-000001", L), (" cust_1", "Ann", "A@X.TEST", None, None, None, L)],
        SIGNUP_FEED,
    )
    out = combine_customer_sources(records(spark, [("cust_1", "active", "crm")]), conform_signups(signups))
    assert out.columns == CUSTOMERS_RAW.fieldNames()
    assert out.count() == 3
    web = out.filter(F.col("source") == "web_signup").orderBy("customer_id").collect()
    assert [r.customer_id for r in web] == [" cust_1", "cust_1"]
    assert all(r.status is None for r in web) and web[0].email == "A@X.TEST"


def test_signup_overlap_matches_references_exactly(spark, tmp_path):
    root = tmp_path / "raw"
    root.mkdir()
    records(spark, [("cust_1", "active", "crm")]).write.parquet(str(root / "customers_raw.parquet"))
    spark.createDataFrame(
        [("cust_1", "Ann", None, L, None, None, L), (" cust_1", "Ann", None, None, None, None, L)], SIGNUP_FEED
    ).write.parquet(str(root / "signup_feed.parquet"))
    got = {r.customer_ref: (r.sends, r.in_customers) for r in jobs.customer_signup_overlap(spark, str(root)).collect()}
    assert got == {"cust_1": (1, True), " cust_1": (1, False)}


def test_table_summary_names_spark_types(spark, data_dir):
    from gatehouse.sources.tables import read_raw

    clicks = read_raw(spark, str(data_dir / "odd"), "clickstream_raw")
    got = {r.column_name: (r.data_type, r.row_count) for r in profile.table_summary(clicks).collect()}
    n = clicks.count()
    assert got["stream_partition"] == ("int", n)
    assert got["stream_offset"] == ("bigint", n)
    assert got["event_timestamp"] == ("timestamp", n)
    assert got["event_id"] == ("string", n)


def test_web_signup_ranks_last_among_sources_at_equal_time(spark):
    from gatehouse.operators.records import current_state

    rows = [
        ("c1", "N", "crm@x.test", "active", L, "crm", L),
        ("c1", "N", "web@x.test", None, L, "web_signup", L),
        ("c1", "N", "api@x.test", "active", L, "partner_api", L),
    ]
    latest = current_state(spark.createDataFrame(rows, CUSTOMERS_RAW)).first()
    assert (latest.source, latest.email, latest.records) == ("web_signup", "web@x.test", 3)
