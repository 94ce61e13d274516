"""Connector settings and record shaping; no broker or database is contacted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rillet.sinks.tables import JdbcTableSink, ParquetTableSink
from rillet.sinks.topics import FolderTopicSink, as_records, kafka_sink_options
from rillet.sources.kafka import decode_records, kafka_source_options


def test_kafka_source_reads_from_the_earliest_offsets_in_capped_batches():
    options = kafka_source_options("broker-1:9092,broker-2:9092", ["area-heads", "sale-pairs"])
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "10000"
    assert options["subscribe"] == "area-heads,sale-pairs"
    assert options["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"


def test_kafka_rows_decode_to_text_records(spark):
    stamp = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame(
        [("word-keys", 2, 7, bytearray(b"spark"), bytearray(b"1"), stamp), ("word-keys", 2, 8, None, None, stamp)],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    records = decode_records(raw)
    assert records.columns == ["topic", "partition", "offset", "key", "value", "ts"]
    assert [(r["key"], r["value"]) for r in records.orderBy("offset").collect()] == [("spark", "1"), (None, None)]


def test_topic_sink_settings_and_records(spark, scratch):
    assert kafka_sink_options("b:9092", "salary") == {"kafka.bootstrap.servers": "b:9092", "topic": "salary", "kafka.acks": "1"}
    frame = spark.createDataFrame([("a017", 12)], "areaid string, headcount long")
    records = as_records(frame, "areaid", "headcount")
    assert records.dtypes == [("key", "string"), ("value", "string")]
    sink = FolderTopicSink(f"{scratch}/topic")
    sink(records, 0)
    sink(records, 0)
    # A retried unit publishes again: delivery to a topic is at-least-once.
    assert spark.read.parquet(f"{scratch}/topic").count() == 2


def test_jdbc_sink_options_carry_timeout_and_batching():
    sink = JdbcTableSink(
        "jdbc:postgresql://db.example/analytics",
        "wordcount",
        # Made-up credentials for the test.
        {"user": "writer", "password": "not-a-real-password", "driver": "org.postgresql.Driver"},
        query_timeout=30,
        batch_size=500,
    )
    options = sink.options()
    assert options["queryTimeout"] == "30" and options["batchsize"] == "500"
    assert options["driver"] == "org.postgresql.Driver"


def test_parquet_sink_replaces_a_retried_unit(spark, scratch):
    sink = ParquetTableSink(f"{scratch}/table")
    rows = spark.range(10).withColumn("batch_id", F.col("id") % 3)
    sink(rows, 0)
    sink(rows.where("id < 4"), 1)
    sink(rows.where("id < 4"), 1)
    assert sink.contents(spark).count() == 14


def test_command_line_runs_a_job(spark, odd, scratch):
    from rillet.__main__ import main

    main(["requests.request_echo", odd, f"{scratch}/echo"])
    written = spark.read.parquet(f"{scratch}/echo")
    assert written.columns == ["request_id", "result"] and written.count() > 0


def test_batches_are_logged_for_inspection(spark, caplog):
    import logging

    from rillet.sinks.console import log_batches

    with caplog.at_level(logging.INFO, logger="rillet.sinks.console"):
        log_batches(rows=2)(spark.range(5), 7)
    assert [r.getMessage() for r in caplog.records] == ["batch 7: {'id': 0}", "batch 7: {'id': 1}"]


def test_shuffle_partitions_are_sized_from_the_input():
    from rillet.session import sized_shuffle_partitions

    assert sized_shuffle_partitions(10**6) == 200
    assert sized_shuffle_partitions(100 * 2**40) == 409_600
    assert sized_shuffle_partitions(10 * 2**30, target_partition_bytes=2**30, minimum=1) == 10
