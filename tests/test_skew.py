"""A key holding a third of all rows: results stay exact under heavy skew."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gatehouse.operators import clicks as click_ops
from gatehouse.operators import features as feat
from gatehouse.operators import sessions
from gatehouse.sources.schemas import CLICKSTREAM_RAW
from test_sessions import brute_force

T0 = datetime(2024, 1, 1)


def skewed_clicks(spark, n=30000):
    """Made-up clicks: user 'hot' holds every third row; ids repeat to make redeliveries."""
    i = F.col("id")
    return spark.range(n).select(
        F.concat(F.lit("e"), (i % (n - 500)).cast("string")).alias("event_id"),
        F.when(i % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (i % 97).cast("string"))).alias("user_id"),
        F.when(i % 11 == 0, F.lit("purchase")).otherwise(F.lit("page_view")).alias("event_type"),
        F.concat(F.lit("/p"), (i % 13).cast("string")).alias("page_url"),
        (F.lit(T0) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), ((i * 7919) % 400000).cast("double"))).alias(
            "event_timestamp"
        ),
        (F.lit(T0) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (i * 11).cast("double"))).alias("received_at"),
        (i % 12).cast("int").alias("stream_partition"),
        i.alias("stream_offset"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in CLICKSTREAM_RAW.fields])


def test_features_exact_for_a_hot_user(spark):
    df = skewed_clicks(spark)
    got = {r.user_id: r for r in feat.user_features(df).collect()}
    pdf = df.toPandas()
    hot = pdf[pdf.user_id == "hot"]
    assert got["hot"].total_events == len(hot)
    assert got["hot"].unique_pages == hot.page_url.nunique()
    assert got["hot"].purchases == int((hot.event_type == "purchase").sum())


def test_first_delivery_exact_under_skew(spark):
    df = skewed_clicks(spark)
    got = {r.event_id: r.stream_offset for r in click_ops.first_deliveries(df).collect()}
    pdf = df.toPandas().sort_values(["received_at", "stream_partition", "stream_offset"])
    expected = pdf.drop_duplicates("event_id").set_index("event_id").stream_offset.to_dict()
    assert got == expected


def test_sessions_exact_for_a_hot_user(spark):
    df = skewed_clicks(spark, n=9000)
    rows = [tuple(r) for r in df.collect()]
    got = sorted(map(tuple, sessions.user_sessions(df, bucket_seconds=600).collect()))
    assert got == brute_force(rows)
