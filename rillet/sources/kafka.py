"""Reading message topics.

The message log is read with Spark's Kafka source.  Its records arrive as
binary key and value; :func:`decode_records` turns them into the text
columns every job here uses (``topic, partition, offset, key, value, ts``),
which is also the layout of a landed record table, so the same jobs run on
a live topic and on a table of landed records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most records one trigger reads, across all partitions.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 10_000


def kafka_source_options(
    bootstrap_servers: str,
    topics: list[str],
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: earliest offsets, capped batches."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    options.update(extra or {})
    return options


def decode_records(raw: DataFrame) -> DataFrame:
    """Kafka rows as text records: topic, partition, offset, key, value, ts."""
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options) -> DataFrame:
    """A stream of text records from ``topics``, starting at the earliest offsets."""
    raw = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topics, **options))
    return decode_records(raw.load())
