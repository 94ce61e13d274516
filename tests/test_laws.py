"""Jobs whose exact rows are left open, checked by their laws on tables with nulls and repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillet.plans import people, text

from .helpers import rows_of


def test_partition_counts_add_up_to_each_batch(spark, odd):
    parts = people.partition_count(spark, odd)
    assert parts.where((F.col("count") < 1) | (F.col("partition_id") < 0)).count() == 0
    per_batch = parts.groupBy("batch_id").agg(F.sum("count").alias("n"))
    assert rows_of(per_batch) == rows_of(people.batch_count(spark, odd))


def test_equal_names_share_a_partition(spark, odd):
    routed = people.layout_by_key(spark, odd)
    spread = routed.groupBy(F.upper("name_upper")).agg(F.countDistinct("partition_id").alias("parts"))
    assert spread.where("parts > 1").count() == 0
    source = spark.read.parquet(f"{odd}/people.parquet")
    assert rows_of(routed.select("seq")) == rows_of(source.select("seq"))
    expected = source.select("seq", F.upper("name").alias("name_upper"))
    assert rows_of(routed.select("seq", "name_upper")) == rows_of(expected)


def test_each_batch_in_one_partition_and_one_folder(spark, odd, scratch):
    run_dir = f"{scratch}/run"
    placed = people.layout_by_batch(spark, odd, run_dir)
    assert placed.groupBy("batch_id").agg(F.countDistinct("partition_id").alias("p")).where("p > 1").count() == 0
    batches = people.source_fixed_batches(spark, odd)
    assert rows_of(placed.drop("partition_id")) == rows_of(batches)
    folders = [d for d in os.listdir(f"{run_dir}/by_batch") if d.startswith("batch_id=")]
    assert len(folders) == batches.select("batch_id").distinct().count()
    written = spark.read.parquet(f"{run_dir}/by_batch").select("seq", "batch_id", "name", "age")
    assert rows_of(written) == rows_of(batches)


def test_long_lines_come_first_among_the_words_of_a_partition(spark, odd):
    words = text.tokenize_space(spark, odd).select(F.spark_partition_id(), F.monotonically_increasing_id(), F.length("line"))
    lengths = {}
    for part, _, length in sorted(tuple(r) for r in words.collect()):
        lengths.setdefault(part, []).append(length)
    assert len(lengths) > 1 and all(found == sorted(found, reverse=True) for found in lengths.values())


def test_console_job_returns_the_printed_rows(spark, odd):
    assert rows_of(people.sink_console(spark, odd)) == rows_of(people.source_fixed_batches(spark, odd))


def test_console_job_writes_every_row_and_prints_a_few(spark, odd, scratch, capfd):
    people.sink_console(spark, odd, 2, f"{scratch}/run")
    table = spark.read.parquet(f"{odd}/people.parquet")
    written = spark.read.schema(table.schema).json(f"{scratch}/run/lines")
    assert written.count() == table.count() > 2
    assert sorted(r.seq for r in written.collect()) == sorted(r.seq for r in table.collect())
    assert "only showing top 2 rows" in capfd.readouterr().out
