"""Publishing rows to a message topic as text key and value.

Delivery to a topic is at-least-once: a batch retried after a failure may
publish some records a second time, and consumers must tolerate that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_records(frame: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """The ``key`` and ``value`` columns of the records to publish, as text."""
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    return frame.select(key_col.cast("string").alias("key"), value_col.cast("string").alias("value"))


def kafka_sink_options(bootstrap_servers: str, topic: str, *, acks: str = "1") -> dict[str, str]:
    """Options for ``write.format("kafka")``: a fixed topic, leader-only acknowledgement."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": acks}


class KafkaTopicSink:
    """Writes each unit's records to a Kafka topic."""

    def __init__(self, bootstrap_servers: str, topic: str, *, acks: str = "1"):
        self.options = kafka_sink_options(bootstrap_servers, topic, acks=acks)

    def __call__(self, records: DataFrame, unit: int) -> None:
        records.select("key", "value").write.format("kafka").options(**self.options).save()


class FolderTopicSink:
    """Appends each unit's records to a Parquet folder standing in for a topic.

    Useful where no broker is reachable; it keeps the topic's at-least-once
    behaviour, since a retried unit appends its records again.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, records: DataFrame, unit: int) -> None:
        records.write.mode("append").parquet(self.path)
