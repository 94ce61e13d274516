"""The corpus pipeline as a whole, and its stages on rows with gaps."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_odd_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # Rows made up for the test: a null text, an empty one, no id and a copy.
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "x y z " * 30)], "doc_id long, text string")
    odd = odd.select("doc_id", "text", *(F.lit(None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns[2:]))
    mixed = docs.union(odd.select(docs.columns)).union(docs.limit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, mixed, tables)
        assert kept.schema.names == docs.columns, name
        assert 0 < kept.count() <= mixed.count(), name
        assert stage(spark, mixed.limit(0), tables).isEmpty(), name


def test_pipeline_gives_ids_of_the_documents_it_keeps(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    ids = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert ids.columns == ["doc_id", "ids"]
    assert ids.join(docs, "doc_id").count() == ids.count() == ids.select("doc_id").distinct().count()
    assert docs.count() // 3 < ids.count() < docs.count()
    assert ids.where(F.size("ids") == 0).isEmpty()
