"""Declared schemas of the raw tables, the stream payload and the job outputs.

Raw tables are read with these schemas instead of inferring them, so a
source that drifts fails loudly at the scan rather than deep in a job.
"""

from pyspark.sql import types as T

CLICKSTREAM_RAW = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("stream_partition", T.IntegerType()),
        T.StructField("stream_offset", T.LongType()),
    ]
)

CLICK_MESSAGES = T.StructType(
    [
        T.StructField("stream_partition", T.IntegerType()),
        T.StructField("stream_offset", T.LongType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

CUSTOMERS_RAW = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SIGNUP_FEED = T.StructType(
    [
        T.StructField("customer_ref", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("signed_up_at", T.TimestampType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("referral_code", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Fields of a click message payload.  Every field is read as text: the event
# time may be ISO-8601 text or epoch milliseconds and is parsed afterwards.
# Unparseable payloads land in the corrupt-record column.
CORRUPT_PAYLOAD = "_corrupt_payload"
CLICK_PAYLOAD = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField(CORRUPT_PAYLOAD, T.StringType()),
    ]
)

USER_FEATURES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("total_events", T.LongType(), False),
        T.StructField("page_views", T.LongType(), False),
        T.StructField("clicks", T.LongType(), False),
        T.StructField("signups", T.LongType(), False),
        T.StructField("purchases", T.LongType(), False),
        T.StructField("unique_pages", T.LongType(), False),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)

# Schema of each raw table, by the name it is stored under.
RAW_TABLES = {
    "clickstream_raw": CLICKSTREAM_RAW,
    "click_messages": CLICK_MESSAGES,
    "customers_raw": CUSTOMERS_RAW,
    "signup_feed": SIGNUP_FEED,
}
