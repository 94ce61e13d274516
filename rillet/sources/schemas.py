"""Declared schemas of the stream inputs.

Streaming reads never infer a schema: a file stream fixes its schema at start,
and inference would need a scan of data that may not have arrived yet.
"""

from __future__ import annotations

from pyspark.sql import types as T

CALL_LOGS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("caller", T.StringType()),
        T.StructField("callee", T.StringType()),
        T.StructField("call_time", T.DoubleType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("function", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SIGNUPS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

PEOPLE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

COUNTER_LOG = T.StructType(
    [
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

COUNTER_ARRIVALS = T.StructType(
    [
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("partition", T.StringType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

BY_TABLE = {
    "call_logs": CALL_LOGS,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "requests": REQUESTS,
    "signups": SIGNUPS,
    "people": PEOPLE,
    "counter_log": COUNTER_LOG,
    "counter_arrivals": COUNTER_ARRIVALS,
    "offset_commits": OFFSET_COMMITS,
}
