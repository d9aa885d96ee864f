"""Parsing click messages read from the event stream.

A message is readable when its payload is a JSON object with a non-empty
string ``event_id``.  Fields are read with a declared schema; a missing
field or JSON null gives NULL; extra fields are ignored.  The event time is
ISO-8601 text with a zone or epoch milliseconds; anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import event_time_from_text, utc_hour_start
from gatehouse.sources.schemas import CLICK_PAYLOAD, CORRUPT_PAYLOAD

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_PAYLOAD}


def parsed_payload(payload: Column | str = "payload") -> Column:
    """The payload as a struct; NULL for NULL or empty text."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(col, CLICK_PAYLOAD, _JSON_OPTIONS)


def _json_type(field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.col("_json"), f"$[0].{field}", "variant"))


def with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Messages with ``_msg`` (parsed struct) and readability flags.

    ``_is_object``: the payload parsed as a JSON object; ``_readable``: an
    object with a non-empty ``event_id``; ``_time``: the parsed event time.
    """
    parsed = messages.withColumn("_msg", parsed_payload("payload")).withColumn(
        "_json", F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    )
    # The declared schema reads numbers as text and ignores text after the object.
    # As the only element of an array, the payload shows its types and must end.
    is_object = (
        F.col("_msg").isNotNull() & F.col(f"_msg.{CORRUPT_PAYLOAD}").isNull() & F.col("_json").isNotNull()
        & F.try_variant_get(F.col("_json"), "$[1]", "variant").isNull()
    )
    event_id = F.when(_json_type("event_id") == "STRING", F.col("_msg.event_id"))
    raw_time = F.col("_msg.event_timestamp")
    quoted_number = (_json_type("event_timestamp") == "STRING") & raw_time.rlike(r"^\s*-?\d+\s*$")
    return parsed.select(
        "*",
        is_object.alias("_is_object"),
        (is_object & event_id.isNotNull() & (event_id != "")).alias("_readable"),
        F.when(~F.coalesce(quoted_number, F.lit(False)), event_time_from_text(raw_time)).alias("_time"),
    ).drop("_json")


def messages_to_clicks(parsed: DataFrame) -> DataFrame:
    """Readable messages as raw click rows (``received_at`` = ``published_at``)."""
    return parsed.filter("_readable").select(
        F.col("_msg.event_id").alias("event_id"),
        F.col("_msg.user_id").alias("user_id"),
        F.col("_msg.event_type").alias("event_type"),
        F.col("_msg.page_url").alias("page_url"),
        F.col("_time").alias("event_timestamp"),
        F.col("published_at").alias("received_at"),
        "stream_partition",
        "stream_offset",
    )


def unreadable_messages(parsed: DataFrame) -> DataFrame:
    """Messages that fail the readability rule, for the quarantine table."""
    return parsed.filter(~F.col("_readable")).select(
        "stream_partition", "stream_offset", "payload", "published_at"
    )


def one_per_position(df: DataFrame) -> DataFrame:
    """Drop replayed copies: one row per (stream_partition, stream_offset)."""
    return df.dropDuplicates(["stream_partition", "stream_offset"])


def message_quality_hourly(messages: DataFrame) -> DataFrame:
    """Unreadable, incomplete and replayed messages per UTC publish hour."""
    parsed = with_parsed_payload(messages)
    raw_time = F.col("_msg.event_timestamp")
    return parsed.groupBy(utc_hour_start("published_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct("stream_partition", "stream_offset")).alias("positions"),
        F.count_if(~F.col("_is_object")).alias("bad_payload"),
        F.count_if(F.col("_is_object") & ~F.col("_readable")).alias("no_event_id"),
        F.count_if(F.col("_is_object") & (raw_time.isNull() | F.col("_time").isNull())).alias("bad_time"),
    )
