"""Streaming jobs: exactly-once ingestion across stops and restarts."""

import pyarrow.parquet as pq
import pytest

from gatehouse.operators.sessions import sessions_from_pages
from gatehouse.streaming import jobs
from gatehouse.plans import features as feature_jobs
from gatehouse.session import recommended_settings
from gatehouse.sources.tables import Warehouse
from oracle import normalized


def split_table(src: str, dest, name: str, parts: int, replay: bool = False, order=None):
    """Write a raw table as several files of one folder, in ``order`` if given."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by([(c, "ascending") for c in order])
    folder = dest / f"{name}.parquet"
    folder.mkdir(parents=True)
    step = max(1, table.num_rows // parts + 1)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")
    if replay:
        # a replayed slice: the same positions delivered again in a later file
        pq.write_table(table.slice(0, step), folder / f"part-{parts:03d}.parquet")
    return folder


def test_message_ingestion_survives_restarts(spark, data_dir, tmp_path):
    src = data_dir / "sf0.01" / "click_messages.parquet"
    root = tmp_path / "landing"
    split_table(str(src), root, "click_messages", 4, replay=True)
    warehouse = str(tmp_path / "wh")
    first = jobs.ingest_click_messages(spark, str(root), warehouse=warehouse, max_files_per_trigger=2)
    partial = first.count()
    again = jobs.ingest_click_messages(spark, str(root), warehouse=warehouse, max_files_per_trigger=1)
    once = jobs.ingest_click_messages(spark, str(data_dir / "sf0.01"), warehouse=str(tmp_path / "once"))
    assert again.count() == partial == once.count()
    assert again.select("stream_partition", "stream_offset").distinct().count() == again.count()
    assert normalized(again.collect()) == normalized(once.collect())
    quarantine = Warehouse(spark, warehouse).read_batches("message_quarantine")
    assert quarantine.select("stream_partition", "stream_offset").distinct().count() == quarantine.count()


def test_streamed_features_equal_batch_features(spark, data_dir, tmp_path):
    src = data_dir / "odd" / "clickstream_raw.parquet"
    root = tmp_path / "landing"
    split_table(str(src), root, "clickstream_raw", 3)
    streamed = jobs.streaming_user_features(spark, str(root), warehouse=str(tmp_path / "wh"), max_files_per_trigger=1)
    batch = feature_jobs.user_features(spark, str(data_dir / "odd"))
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_streamed_dedupe_keeps_first_delivery(spark, data_dir, tmp_path):
    src = data_dir / "odd" / "clickstream_raw.parquet"
    root = tmp_path / "landing"
    # the stream delivers clicks in the order they were received
    split_table(str(src), root, "clickstream_raw", 3, order=("received_at", "stream_partition", "stream_offset"))
    warehouse = str(tmp_path / "wh")
    streamed = jobs.streaming_dedupe_events(spark, str(root), warehouse=warehouse, max_files_per_trigger=1)
    rerun = jobs.streaming_dedupe_events(spark, str(root), warehouse=warehouse, max_files_per_trigger=1)
    whole = jobs.streaming_dedupe_events(spark, str(data_dir / "odd"), warehouse=str(tmp_path / "whole"))
    assert normalized(streamed.collect()) == normalized(rerun.collect()) == normalized(whole.collect())


@pytest.mark.parametrize("job", [jobs.streaming_event_counts_watermarked, jobs.streaming_sessions])
def test_windowed_streams_run(spark, data_dir, tmp_path, job):
    out = job(spark, str(data_dir / "sf0.001"), warehouse=str(tmp_path / "wh"))
    assert out.count() > 0


def test_watermarked_counts_equal_batch_counts_for_closed_windows(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from gatehouse.sources.tables import read_raw

    root = str(data_dir / "sf0.01")
    streamed = jobs.streaming_event_counts_watermarked(spark, root, warehouse=str(tmp_path / "wh"))
    clicks = read_raw(spark, root, "clickstream_raw")
    ahead = F.unix_micros("event_timestamp") - F.unix_micros("received_at")
    usable = clicks.filter(F.col("event_timestamp").isNotNull() & (ahead <= 3_600_000_000))
    batch = (
        usable.groupBy(F.window("event_timestamp", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events")
    )
    watermark = usable.agg(F.max("event_timestamp")).first()[0] - __import__("datetime").timedelta(hours=2)
    closed = batch.filter(F.col("window_end") <= F.lit(watermark))
    assert streamed.count() > 0
    assert normalized(streamed.collect()) == normalized(closed.collect())


def test_every_failing_hour_is_alerted_once(spark, data_dir, tmp_path):
    root = tmp_path / "landing"
    split_table(str(data_dir / "sf0.001" / "customers_raw.parquet"), root, "customers_raw", 2, order=("landed_at",))
    warehouse = str(tmp_path / "wh")
    for _ in range(2):
        hours = jobs.streaming_customer_null_monitor(spark, str(root), warehouse=warehouse, max_files_per_trigger=1)
        failing = sorted(r.window_start for r in hours.filter("NOT passed").collect())
        alerts = sorted(r.window_start for r in Warehouse(spark, warehouse).read_batches("customer_null_alerts").collect())
        assert alerts == failing and len(failing) > 2


def test_ids_are_remembered_on_disk_if_the_session_says_so(spark, data_dir, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(setting, recommended_settings(1, 1)[setting])
    try:
        root = tmp_path / "landing"
        order = ("received_at", "stream_partition", "stream_offset")
        split_table(str(data_dir / "sf0.001" / "clickstream_raw.parquet"), root, "clickstream_raw", 2, replay=True, order=order)
        kept = jobs.streaming_dedupe_events(spark, str(root), warehouse=str(tmp_path / "wh"), max_files_per_trigger=1)
        ids = kept.filter("event_id IS NOT NULL").select("event_id")
        assert ids.count() == ids.distinct().count() > 0
    finally:
        spark.conf.unset(setting)


def by_arrival(data_dir, tmp_path, parts):
    root = tmp_path / "landing"
    split_table(
        str(data_dir / "sf0.01" / "clickstream_raw.parquet"), root, "clickstream_raw", parts, replay=True,
        order=("received_at", "stream_partition", "stream_offset"),
    )
    return str(root)


def keeps_state(warehouse):
    """Whether a stream of the warehouse remembers rows in Spark's state store."""
    return any((checkpoint / "state").exists() for checkpoint in warehouse.rglob("_checkpoints/*"))


def test_sessions_close_over_many_batches_as_over_one(spark, data_dir, tmp_path):
    # With so long an allowance all sessions stay open from batch to batch.
    options = {"gap": "3 hours", "lateness": "200 days"}
    root = by_arrival(data_dir, tmp_path, 3)

    def cut(name, files):
        jobs.streaming_sessions(spark, root, str(tmp_path / name), max_files_per_trigger=files, **options)
        pages = Warehouse(spark, str(tmp_path / name)).read_batches("session_pages")
        last = pages.agg({"batch_id": "max"}).first()[0]
        return normalized(sessions_from_pages(pages.filter(pages.batch_id == last)).collect())

    whole, parts = cut("whole", None), cut("parts", 1)
    assert parts == whole and len(whole) > 1000 and not keeps_state(tmp_path / "parts")
    closed = jobs.streaming_sessions(spark, root, str(tmp_path / "closed"), max_files_per_trigger=1)
    again = jobs.streaming_sessions(spark, root, str(tmp_path / "closed"), max_files_per_trigger=1)
    assert closed.count() == again.count() == again.select("user_id", "session_start").distinct().count() > 1000


def test_compared_sessions_keep_no_click_as_state(spark, data_dir, tmp_path):
    root = by_arrival(data_dir, tmp_path, 2)
    whole = jobs.session_window_validation(spark, root)
    parts = jobs.session_window_validation(spark, root, str(tmp_path / "wh"), max_files_per_trigger=1)
    assert normalized(parts.collect()) == normalized(whole.collect()) and not keeps_state(tmp_path / "wh")
