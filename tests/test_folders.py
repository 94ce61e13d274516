"""Tables with one folder per batch."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from rillet.operators import layout

from .helpers import rows_of


def test_each_folder_holds_one_file_and_nothing_else(spark, scratch):
    rows = spark.range(300).withColumn("batch_id", F.expr("id div 3"))
    layout.write_by_batch(layout.by_batch(rows), f"file://{scratch}/table")
    assert sorted(os.listdir(f"{scratch}/table")) == sorted(f"batch_id={k}" for k in range(100))
    assert {len(os.listdir(f"{scratch}/table/batch_id={k}")) for k in range(100)} == {1}
    assert rows_of(spark.read.parquet(f"{scratch}/table")) == rows_of(rows)


def test_batches_of_any_size_and_in_several_tasks_are_written_whole(spark, scratch):
    rows = spark.range(0, 2000, 1, 4).select("id", F.expr("CASE WHEN id % 7 > 0 THEN id % 5 DIV 2 END").alias("batch_id"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        layout.write_by_batch(rows, f"{scratch}/table")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    written = spark.read.parquet(f"{scratch}/table")
    assert rows_of(written) == rows_of(rows)
    assert written.where("batch_id IS NULL").count() == 286


def test_values_of_all_plain_types_come_back(spark, scratch):
    moment = dt.datetime(1970, 1, 1, 3, 4, 5, 678901)
    kinds = "batch_id int, a double, b decimal(20,3), c boolean, d string, e binary, f date, g timestamp, h timestamp_ntz, i byte"
    rows = spark.createDataFrame(
        [(1, 0.1, Decimal("12345678901234567.125"), True, "é", bytearray(b"\0x"), moment.date(), moment, moment, -3), (2, *[None] * 9)], kinds
    )
    layout.write_by_batch(rows, f"{scratch}/table")
    written = spark.read.parquet(f"{scratch}/table").select(rows.columns)
    assert written.dtypes == rows.dtypes
    assert rows_of(written) == rows_of(rows)


def test_a_later_write_replaces_only_its_own_batches(spark, scratch):
    first = spark.range(9).selectExpr("id", "id div 3 AS batch_id")
    layout.write_by_batch(first, f"{scratch}/table")
    layout.write_by_batch(spark.range(50, 52).selectExpr("id", "1L AS batch_id"), f"{scratch}/table")
    found = [(r.id, r.batch_id) for r in spark.read.parquet(f"{scratch}/table").orderBy("id").collect()]
    assert found == [(0, 0), (1, 0), (2, 0), (6, 2), (7, 2), (8, 2), (50, 1), (51, 1)]


def test_columns_that_only_spark_stores_are_written_too(spark, scratch):
    rows = spark.range(4).selectExpr("id div 2 AS batch_id", "make_ym_interval(1, CAST(id AS INT)) AS span")
    layout.write_by_batch(rows, f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").where("span >= INTERVAL '1-2' YEAR TO MONTH").count() == 2
