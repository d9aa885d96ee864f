"""Merges keep every row when a day or batch grows after it was merged."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import features as feat
from gatehouse.operators import records
from gatehouse.operators.quality import DataQualityError
from gatehouse.plans import customers, features, maintained
from gatehouse.sources.messages import with_parsed_payload
from gatehouse.sources.schemas import CUSTOMERS_RAW, RAW_TABLES
from gatehouse.sources.tables import VersionedTable, Warehouse, read_raw
from gatehouse.streaming.jobs import maintain_features

T0, T1 = datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 6)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def customer(name, source, at):
    # Made-up records for these tests.
    return (name, name.title(), f"{name}@x.test", "active", T0, source, at)


def assert_features_of(wh, clicks):
    assert rows_of(maintained.stored_features(wh)) == rows_of(feat.user_features(clicks).select("user_id", *feat.FEATURE_COLUMNS))


def january(spark, data_dir, before=datetime(2024, 1, 4, 23)):
    clicks = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw")
    return clicks.filter(F.col("received_at") < F.lit(before))


def test_a_day_merged_at_noon_is_completed_later(spark, data_dir, workdir):
    clicks, wh = january(spark, data_dir), Warehouse(spark, workdir)
    times = sorted(r.received_at for r in clicks.select("received_at").collect())
    noon = next(b for a, b in zip(times, times[1:]) if a.date() == b.date() and a < b)  # splits a day
    for part in (january(spark, data_dir, noon), clicks):
        days = {t.date() for t in times if (t < noon) == (part is not clicks)}
        assert maintained.merge_received_days(wh, part) == len(days)
    assert_features_of(wh, clicks)
    assert maintained.merge_received_days(wh, clicks) == 0
    assert_features_of(wh, clicks)


def test_clicks_that_appear_below_a_merged_offset_are_not_lost(spark, data_dir, workdir):
    clicks, wh = january(spark, data_dir), Warehouse(spark, workdir)
    maintained.merge_received_days(wh, clicks.filter("stream_offset % 7 <> 0"), one_at_a_time=False)
    maintained.merge_received_days(wh, clicks)
    assert_features_of(wh, clicks)
    assert maintained.merge_received_days(wh, clicks) == 0


@pytest.mark.parametrize("stopped_at", ["user_pages", "clickstream_features"])
def test_an_interrupted_merge_is_completed_and_counts_once(spark, data_dir, workdir, monkeypatch, stopped_at):
    clicks, wh = january(spark, data_dir), Warehouse(spark, workdir)
    write = Warehouse.write_partitions
    writes = []

    def stop(self, name, df, column):
        writes.append(name)
        if name == stopped_at and writes.count(name) == 2:
            # Half of the partitions are written when the run dies.
            write(self, name, df.filter("bucket % 2 = 0"), column)
            raise KeyboardInterrupt
        return write(self, name, df, column)

    monkeypatch.setattr(Warehouse, "write_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        maintained.merge_received_days(wh, clicks)
    monkeypatch.undo()
    maintained.merge_received_days(wh, clicks)
    assert_features_of(wh, clicks)


def test_a_lost_partition_is_noticed_and_rebuilt(spark, data_dir, workdir):
    clicks, wh = january(spark, data_dir), Warehouse(spark, workdir)
    maintained.merge_received_days(wh, clicks, one_at_a_time=False)
    assert not maintained.state_is_lost(wh)
    shutil.rmtree(next(Path(workdir, "user_pages").glob("bucket=*")))
    with pytest.raises(RuntimeError, match="state"):
        maintain_features(None, wh, "")
    assert maintained.merge_received_days(wh, clicks) == 1
    assert_features_of(wh, clicks)


def test_a_merge_rewrites_only_the_partitions_of_its_users(spark, data_dir, workdir):
    clicks, wh = january(spark, data_dir, datetime(2024, 3, 1)), Warehouse(spark, workdir)
    maintained.merge_into_features(wh, clicks, 0)
    user = clicks.filter("user_id IS NOT NULL").first().user_id
    maintained.merge_into_features(wh, clicks.filter(F.col("user_id") == user), 1)
    merges = wh.read_appended("user_pages").groupBy("bucket").agg(F.max("merge_id").alias("merge_id"))
    assert merges.filter("merge_id = 1").count() == 1 and merges.count() > 5
    twice = clicks.unionByName(clicks.filter(F.col("user_id") == user))
    assert_features_of(wh, twice)


@pytest.mark.parametrize("one_at_a_time", [False, True])
def test_a_grown_batch_and_two_sources_at_one_time(spark, workdir, one_at_a_time):
    first = [customer("ann", "crm", T0), customer("bo", "crm", T0)]
    more = [*first, customer("cy", "crm", T0), customer("ann", "billing", T0), customer("ann", "crm", T1)]
    table = VersionedTable(spark, f"{workdir}/current")
    customers.upsert_batches(table, spark.createDataFrame(first, CUSTOMERS_RAW), one_at_a_time)
    landed = spark.createDataFrame(more, CUSTOMERS_RAW)
    customers.upsert_batches(table, landed, one_at_a_time)
    assert rows_of(table.read()) == rows_of(records.current_state(landed))
    assert customers.upsert_batches(table, landed, one_at_a_time) == 0


def test_landing_reads_new_files_only_and_completes_a_batch(spark, tmp_path):
    ann, bo = customer("ann", "crm", T0), customer("bo", "crm", T0)
    files = spark.createDataFrame([ann], CUSTOMERS_RAW).write.mode("append")
    files.parquet(f"{tmp_path}/raw/customers_raw.parquet")
    signup = [("cy", "Cy", "cy@x.test", T0, None, None, T1)]
    spark.createDataFrame(signup, RAW_TABLES["signup_feed"]).write.parquet(f"{tmp_path}/raw/signup_feed.parquet")
    cy = ("cy", "Cy", "cy@x.test", None, T0, "web_signup", T1)

    def land():
        return rows_of(customers.ingest_customer_sources(spark, f"{tmp_path}/raw", f"{tmp_path}/wh"))

    assert land() == land() == sorted([ann, cy], key=repr)
    # A later file of the same landing hour, with a record that was sent twice.
    spark.createDataFrame([ann, bo], CUSTOMERS_RAW).write.mode("append").parquet(f"{tmp_path}/raw/customers_raw.parquet")
    assert land() == land() == sorted([ann, ann, bo, cy], key=repr)
    logged = list((tmp_path / "wh/_checkpoints/customer_landing_customers_raw/commits").glob("[0-9]*"))
    assert len(logged) == 2


def test_a_failed_gate_ends_the_job_and_keeps_the_published_version(spark, data_dir):
    root = str(data_dir / "sf0.01")
    published = customers.gated_publish_customers(spark, root, min_rows=1, max_null_rate=1.0)
    with pytest.raises(DataQualityError):
        customers.gated_publish_customers(spark, root, min_rows=10**9)
    assert rows_of(spark.table("gatehouse_published.customers")) == rows_of(published)


def test_signup_feed_below_the_minimum_raises(spark, data_dir):
    with pytest.raises(DataQualityError):
        customers.signup_feed_validation(spark, str(data_dir / "sf0.001"))


def test_backfill_returns_only_the_dates_asked_for(spark, data_dir, workdir):
    root = str(data_dir / "sf0.001")
    features.feature_backfill_daily(spark, root, "2024-02-01", "2024-02-03", warehouse=workdir)
    again = features.feature_backfill_daily(spark, root, "2024-02-02", "2024-02-02", warehouse=workdir)
    assert [str(r[0]) for r in again.select("as_of_date").distinct().collect()] == ["2024-02-02"]


def test_a_missing_data_folder_is_an_error_not_an_empty_table(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    assert table.read() is None
    table.publish("nowhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read()


def test_payload_types_are_strict(spark):
    # Made-up messages: only the first has a text id and a time that counts.
    payloads = [
        ('{"event_id":"e1","event_timestamp":1704067200000}', True, True),
        ('{"event_id":123}', False, False),
        ('{"event_id":{"a":1}}', False, False),
        ('{"event_id":"e2"} tail', False, False),
        ('{"event_id":"e3","event_timestamp":"1704067200000"}', True, False),
    ]
    found = with_parsed_payload(spark.createDataFrame([(p,) for p, *_ in payloads], "payload string")).collect()
    assert [(r._readable, r._time is not None) for r in found] == [(a, b) for _, a, b in payloads]


def test_features_are_read_from_and_published_to_named_tables(spark, data_dir, workdir):
    root = str(data_dir / "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_named")
    read_raw(spark, root, "clickstream_raw").write.mode("overwrite").saveAsTable("raw_named.clickstream_raw")
    made = features.clickstream_feature_table(spark, "table:raw_named", workdir, publish_as="raw_named.click_features")
    assert rows_of(spark.sql("SELECT * FROM raw_named.click_features")) == rows_of(made)


def test_a_merge_writes_as_much_as_its_clicks_need(spark, workdir):
    # Made-up clicks: a thousand users on the first day, one of them on the second.
    rows = [(f"e{i}", f"u{i}", "click", f"/{i}", T0, T0, 0, i) for i in range(1000)]
    rows.append(("again", "u7", "purchase", "/7", T1, T1 + timedelta(days=1), 0, 1000))
    clicks, wh = spark.createDataFrame(rows, RAW_TABLES["clickstream_raw"]), Warehouse(spark, workdir)
    maintained.merge_received_days(wh, clicks.filter("stream_offset < 1000"))
    before = set(Path(workdir).glob("*/bucket=*/*.parquet"))
    assert maintained.merge_received_days(wh, clicks) == 1
    added = set(Path(workdir).glob("*/bucket=*/*.parquet")) - before
    assert before <= set(Path(workdir).glob("*/bucket=*/*.parquet"))
    assert len(added) == 2 and spark.read.parquet(*map(str, added)).count() == 2
    assert_features_of(wh, clicks)
