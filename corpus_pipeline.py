"""A training corpus from raw documents: quality, copies, benchmarks, secrets, tokens.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last returns their token ids.  ``run`` stores each
stage's result in the shared work folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontaminate import drop_contaminated
from rillet.llm.jobs import tokenizer_file
from rillet.llm.pieces import encode_texts
from rillet.llm.quality_rules import fit_rules, keep_accepted
from rillet.llm.secret_scans import randomness_cutoffs, redact
from rillet.llm.simhash import keep_one_of_each
from rillet.llm.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_accepted(docs, fit_rules(docs, read_table(spark, tables_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret; ``n_chars`` is that of the new text."""
    clean = docs.withColumn("text", redact(F.col("text"), randomness_cutoffs(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_quality),
    ("near copies", without_copies),
    ("benchmark items", without_benchmarks),
    ("secrets", without_secrets),
    ("token ids", as_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, from the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
