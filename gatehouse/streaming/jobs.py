"""Structured Streaming jobs over the raw tables read as file streams.

Sinks are made exactly-once in one of two ways:

* ``foreachBatch`` writes each micro-batch into its own ``batch_id``
  partition with dynamic partition overwrite, so a batch replayed after a
  crash replaces its own output and nothing else;
* versioned tables record the last merged batch with each commit, so a
  replayed batch is recognised and skipped.

Checkpoints live in the job's warehouse folder on shared storage; restarting
a job with the same warehouse resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gatehouse.functions import MICROS_PER_HOUR, rate
from gatehouse.operators import sessions
from gatehouse.operators.clicks import CLICK_COLUMNS, first_deliveries, first_delivery
from gatehouse.plans.maintained import merge_into_features, state_is_lost, stored_features
from gatehouse.sources.messages import (
    messages_to_clicks,
    one_per_position,
    unreadable_messages,
    with_parsed_payload,
)
from gatehouse.sources.schemas import CLICKSTREAM_RAW, RAW_TABLES
from gatehouse.sources.tables import VersionedTable, Warehouse, materialize, new_workspace, read_raw


def _warehouse(spark: SparkSession, warehouse: str | None, job: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_workspace(spark, job))


def file_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` below ``root`` as a stream with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from ``root`` with a file-name filter, since a file
    stream needs a folder.  With a root of ``table:<schema>``, the catalog table is.
    """
    reader: DataStreamReader = spark.readStream.schema(RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if root.startswith("table:"):
        # A table has a schema of its own.
        return spark.readStream.table(f"{root.removeprefix('table:')}.{name}")
    path = f"{root.rstrip('/')}/{name}.parquet"
    # Spark lists the files, so this works on any storage it can read.
    files = spark.read.schema(RAW_TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _run_available(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def drain_into(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand what is new in a stream to ``write(batch, batch_id)``, then stop."""
    _run_available(stream.writeStream.foreachBatch(write), checkpoint)


def _position_ranges(rows: DataFrame):
    """Offset range per stream partition of a micro-batch (one row per partition)."""
    return rows.groupBy("stream_partition").agg(
        F.min("stream_offset").alias("lo"), F.max("stream_offset").alias("hi")
    ).collect()


def append_new_positions(wh: Warehouse, name: str, rows: DataFrame, batch_id: int) -> None:
    """Write the rows of a batch whose stream position earlier batches lack.

    Earlier output is read only inside the batch's offset ranges, which the
    Parquet scan prunes by row-group statistics.
    """
    earlier = wh.read_batches(name, before=batch_id)
    if earlier is not None:
        ranges = _position_ranges(rows)
        if ranges:
            inside = reduce(
                lambda a, b: a | b,
                [
                    (F.col("stream_partition") == r.stream_partition)
                    & F.col("stream_offset").between(r.lo, r.hi)
                    for r in ranges
                ],
            )
            seen = earlier.filter(inside).select("stream_partition", "stream_offset")
            rows = rows.join(seen, ["stream_partition", "stream_offset"], "left_anti")
    wh.write_batch(name, rows, batch_id)


def _read_table(wh: Warehouse, name: str, columns, schema) -> DataFrame:
    stored = wh.read_batches(name)
    if stored is None:
        return wh.spark.createDataFrame([], schema)
    return stored.select(*columns)


# ---------------------------------------------------------------- message ingestion


def ingest_messages(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Drain a click-message stream into ``clickstream_raw`` and a quarantine.

    Each position lands at most once however often the job restarts; late
    events are kept; unreadable messages go to ``message_quarantine``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed = with_parsed_payload(one_per_position(batch))
            append_new_positions(wh, "clickstream_raw", messages_to_clicks(parsed), batch_id)
            append_new_positions(wh, "message_quarantine", unreadable_messages(parsed), batch_id)
        finally:
            batch.unpersist()

    _run_available(stream.writeStream.foreachBatch(process), checkpoint)


def ingest_click_messages(
    spark: SparkSession, root: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``click_messages`` into a raw click table, exactly once per message."""
    wh = _warehouse(spark, warehouse, "ingest_click_messages")
    stream = file_stream(spark, root, "click_messages", max_files_per_trigger)
    ingest_messages(stream, wh, f"{wh.root}/_checkpoints/ingest_click_messages")
    return _read_table(wh, "clickstream_raw", CLICK_COLUMNS, CLICKSTREAM_RAW)


# ---------------------------------------------------------------- live features


def _last_batch(table: VersionedTable) -> int:
    head = table.head()
    if head is None or not (head.note or "").startswith("batch "):
        return -1
    return int(head.note.split()[1])


def maintain_features(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Merge every micro-batch of clicks into the stored features of its users.

    Batches keep their number when they are replayed, and a repeated merge changes
    nothing.
    """
    if state_is_lost(wh):
        raise RuntimeError(f"the features below {wh.root} lack a part of their state; stream the clicks into a new warehouse")
    _run_available(
        stream.writeStream.foreachBatch(lambda batch, batch_id: merge_into_features(wh, batch, batch_id)), checkpoint
    )


def streaming_user_features(
    spark: SparkSession, root: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-user features kept up to date from the click stream."""
    wh = _warehouse(spark, warehouse, "streaming_user_features")
    stream = file_stream(spark, root, "clickstream_raw", max_files_per_trigger)
    maintain_features(stream, wh, f"{wh.root}/_checkpoints/streaming_user_features")
    return stored_features(wh)


# ---------------------------------------------------------------- deduplication


def dedupe_stream(stream: DataFrame, wh: Warehouse, checkpoint: str) -> None:
    """Append the first delivery of each event id to a table; rows without an id are left out.

    Spark's state store remembers every id without a time limit, with the time of the
    batch that brought it first.  A batch looks up only its own ids there; those whose
    first time is its own are new.  Of several deliveries in one batch, the earliest
    (received_at, partition, offset) is kept.
    """
    events = (
        stream.filter(F.col("event_id").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(F.col("event_id").alias("_event_key"))
        .agg(F.min(first_delivery()).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("now"))
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("since") == F.col("now"))
        wh.write_batch("clicks_deduped", new.select(*[F.col(f"first.{c}").alias(c) for c in CLICK_COLUMNS]), batch_id)

    _run_available(events.writeStream.outputMode("update").foreachBatch(append), checkpoint)


def streaming_dedupe_events(
    spark: SparkSession, root: str, warehouse: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drop repeated deliveries of click events as they stream in; rows without an id all pass."""
    wh = _warehouse(spark, warehouse, "streaming_dedupe_events")
    stream = file_stream(spark, root, "clickstream_raw", max_files_per_trigger)
    dedupe_stream(stream, wh, f"{wh.root}/_checkpoints/streaming_dedupe_events")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        # Negative numbers keep these batches apart from those of the rows with an id.
        wh.write_batch("clicks_deduped", batch.select(*CLICK_COLUMNS), -1 - batch_id)

    nameless = stream.filter(F.col("event_id").isNull()).writeStream.foreachBatch(pass_on)
    _run_available(nameless, f"{wh.root}/_checkpoints/streaming_dedupe_events_nameless")
    return _read_table(wh, "clicks_deduped", CLICK_COLUMNS, CLICKSTREAM_RAW)


# ---------------------------------------------------------------- windowed monitors


def _plausible_times(clicks: DataFrame, future_allowance_hours: float = 1.0) -> DataFrame:
    """Clicks with an event time no more than the allowance ahead of receipt.

    Far-future times would push an event-time watermark months ahead and
    close every open window, so they are kept out of event-time windows.
    """
    ahead = F.unix_micros("event_timestamp") - F.unix_micros("received_at")
    return clicks.filter(
        F.col("event_timestamp").isNotNull() & (ahead <= F.lit(int(future_allowance_hours * MICROS_PER_HOUR)))
    )


def streaming_event_counts_watermarked(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Click counts per event-time hour and type, closed after ``lateness``.

    Windows are emitted once the watermark passes their end (append mode);
    events later than that are dropped by design.  Windows still open when
    the stream is drained are not in the output yet.
    """
    wh = _warehouse(spark, warehouse, "streaming_event_counts_watermarked")
    clicks = _plausible_times(file_stream(spark, root, "clickstream_raw", max_files_per_trigger))
    counts = (
        clicks.withWatermark("event_timestamp", lateness)
        .groupBy(F.window("event_timestamp", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "events",
        )
    )
    out = wh.path("event_counts_hourly")
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    _run_available(writer, f"{wh.root}/_checkpoints/streaming_event_counts")
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, event_type string, events bigint"
    ).parquet(out)


def streaming_customer_null_monitor(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    min_rows: int = 10,
    max_null_rate: float = 0.05,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Email NULL rate per landing hour, updated as customer records arrive.

    The hourly aggregate runs in update mode; each micro-batch replaces the
    changed hours in the monitor table.  An hour that fails is alerted once: when
    records two hours younger have landed, or else when the stream is drained.
    Returns the monitor table.
    """
    wh = _warehouse(spark, warehouse, "streaming_customer_null_monitor")
    customers = file_stream(spark, root, "customers_raw", max_files_per_trigger)
    hourly = (
        customers.withWatermark("landed_at", "1 hour")
        .groupBy(F.window("landed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("email").isNull()).alias("null_count"))
    )
    table = wh.table("customer_null_monitor")

    def alert(hours: DataFrame, batch_id: int, alerted: DataFrame | None) -> None:
        failed = hours.filter(~F.col("passed"))
        if alerted is not None:
            failed = failed.join(alerted.select("window_start"), "window_start", "left_anti")
        wh.write_batch("customer_null_alerts", failed, batch_id)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(table):
            return
        judged = batch.select(
            F.col("w.start").alias("window_start"),
            "row_count",
            "null_count",
            rate("null_count", "row_count").alias("null_rate"),
        ).withColumn(
            "passed",
            (F.col("row_count") >= F.lit(min_rows)) & (F.col("null_rate") <= F.lit(float(max_null_rate))),
        )
        current = table.read()
        if current is not None:
            kept = current.join(judged.select("window_start"), ["window_start"], "left_anti")
            judged_all = kept.unionByName(judged)
        else:
            judged_all = judged
        latest = judged_all.agg(F.max("window_start")).scalar()
        closed = judged_all.filter(F.col("window_start") + F.expr("INTERVAL 2 HOURS") <= latest)
        alert(closed, batch_id, wh.read_batches("customer_null_alerts", before=batch_id))
        table.commit(judged_all, note=f"batch {batch_id}")

    writer = hourly.writeStream.outputMode("update").foreachBatch(process)
    _run_available(writer, f"{wh.root}/_checkpoints/streaming_customer_null_monitor")
    stored = table.read()
    if stored is None:
        return spark.createDataFrame(
            [], "window_start timestamp, row_count bigint, null_count bigint, null_rate double, passed boolean"
        )
    # The hours still open get a batch of their own, after the last one of the stream.
    alert(stored, -1 - _last_batch(table), wh.read_batches("customer_null_alerts"))
    return stored


_SESSIONS_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, events bigint, pages bigint, has_purchase boolean"
)


def _seconds(spark: SparkSession, duration: str) -> int:
    return spark.sql(f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL '{duration}')").first()[0]


def close_sessions(stream: DataFrame, wh: Warehouse, checkpoint: str, gap_seconds: int, lateness_seconds: int) -> None:
    """Cut every micro-batch into sessions and append those that no later click can reach.

    The watermark lies ``lateness_seconds`` before the latest click.  Sessions that ended
    at least the gap before it are closed.  The next batch reads the pages of the others
    from a table, and from another which clicks were delivered before.  So what is
    remembered lies in storage, and no task needs memory for it.
    """
    happened, gap, lateness = F.unix_micros("event_timestamp"), gap_seconds * 1_000_000, lateness_seconds * 1_000_000

    def watermark(before: int) -> int | None:
        times = wh.read_batches("session_times", before)
        latest = None if times is None else times.agg(F.max("latest")).first()[0]
        return None if latest is None else latest - lateness

    def process(batch: DataFrame, batch_id: int) -> None:
        passed, earlier = watermark(batch_id), wh.read_batches("session_clicks", before=batch_id)
        if passed is not None and earlier is not None:
            repeatable = earlier.filter(happened + lateness > passed).select("event_id")
            batch = batch.filter(happened > passed).join(repeatable, "event_id", "left_anti")
        columns = ["event_id", "user_id", "event_type", "page_url", "event_timestamp"]
        wh.write_batch("session_clicks", first_deliveries(batch).select(*columns), batch_id)
        clicks = wh.read_batches("session_clicks")
        if clicks is None:
            return
        clicks = clicks.filter(F.col("batch_id") == batch_id)
        wh.write_batch("session_times", clicks.agg(F.max(happened).alias("latest")), batch_id)

        # Joining reads the parts twice, so they are stored instead of being cut twice.
        wh.write_batch("session_parts", sessions.session_pages(clicks, gap_seconds), batch_id)
        pages = wh.read_batches("session_parts").filter(F.col("batch_id") == batch_id).drop("batch_id")
        last_pages = wh.read_batches("session_pages")
        if last_pages is not None:
            waiting, closed = last_pages.filter(F.col("batch_id") == batch_id - 1), wh.read_batches("closed_sessions")
            if closed is not None:
                closed = closed.filter(F.col("batch_id") == batch_id - 1).select("user_id", "session_start")
                waiting = waiting.join(closed, ["user_id", "session_start"], "left_anti")
            pages = pages.unionByName(waiting.drop("batch_id"))
        wh.write_batch("session_pages", sessions.join_session_pages(pages, gap_seconds), batch_id)
        found = sessions.sessions_from_pages(wh.read_batches("session_pages").filter(F.col("batch_id") == batch_id))
        is_closed = F.unix_micros("session_end") + gap <= watermark(batch_id + 1)
        wh.write_batch("closed_sessions", found.filter(is_closed), batch_id)

    drain_into(stream, process, checkpoint)


def streaming_sessions(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    gap: str = "30 minutes",
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """User sessions built continuously from the click stream.

    A session closes once the watermark passes its last event plus the gap;
    it is then appended to the sessions table.  Redeliveries of an event count
    once; events without an id are told apart by their position.  Distinct pages are estimated.
    """
    wh = _warehouse(spark, warehouse, "streaming_sessions")
    clicks = _plausible_times(file_stream(spark, root, "clickstream_raw", max_files_per_trigger)).filter(
        F.col("user_id").isNotNull()
    )
    position = F.concat_ws(":", "stream_partition", "stream_offset")
    close_sessions(
        clicks.withColumn("event_id", F.coalesce("event_id", position)), wh, f"{wh.root}/_checkpoints/closed_sessions",
        _seconds(spark, gap), _seconds(spark, lateness),
    )
    columns = ["user_id", "session_start", "session_end", "events", "pages", "has_purchase"]
    return _read_table(wh, "closed_sessions", columns, _SESSIONS_SCHEMA)


def session_window_validation(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    lateness_hours: float = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """What a lateness allowance costs: batch sessions beside streamed ones, per UTC date.

    The first delivery of every click is stored and then read as a stream that drops clicks
    received more than ``lateness_hours`` after they happened.  Each micro-batch appends the
    sessions among its own clicks; these pieces are joined when the stream is drained, so open
    sessions count too and no click is kept as state.  Every run compares all clicks anew.
    """
    # A folder for each run: a click that was received first may arrive later than the last run.
    wh = Warehouse(spark, f"{_warehouse(spark, warehouse, 'session_window_validation').root}/compared-{uuid.uuid4().hex[:12]}")
    usable = F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    delay = F.unix_micros("received_at") - F.unix_micros("event_timestamp")
    late = F.coalesce(delay > F.lit(int(lateness_hours * MICROS_PER_HOUR)), F.lit(False))
    clicks = materialize(first_deliveries(read_raw(spark, root, "clickstream_raw").filter(usable)), wh.path("session_clicks"))

    def cut(batch: DataFrame, batch_id: int) -> None:
        wh.write_batch("session_pieces", sessions.user_sessions(batch.filter(~late)), batch_id)

    reader = spark.readStream.schema(CLICKSTREAM_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    drain_into(reader.parquet(wh.path("session_clicks")), cut, f"{wh.root}/_checkpoints/session_pieces")
    pieces = _read_table(
        wh, "session_pieces", ["user_id", "session_start", "session_end", "events"],
        "user_id string, session_start timestamp, session_end timestamp, events bigint",
    )
    return sessions.compare_sessions(clicks, late, sessions.user_sessions(clicks), sessions.join_session_pieces(pieces))
