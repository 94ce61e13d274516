"""Jobs over a folder of corpus tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontaminate import find_items
from rillet.llm.licenses import scan_licenses
from rillet.llm.main_text import extract_main_text
from rillet.llm.manifest import RECORD, fold, merkle_proofs, path_digest, record_digest
from rillet.llm.pieces import decode_ids, encode_texts
from rillet.llm.quality_model import fit_quality, score_quality
from rillet.llm.quality_rules import fit_rules, judge_quality
from rillet.llm.repeats import remove_repeats
from rillet.llm.search import search
from rillet.llm.secret_scans import randomness_cutoffs, scan_secrets
from rillet.llm.simhash import near_duplicates
from rillet.llm.tables import read_table
from rillet.llm.token_counts import count_tokens
from rillet.llm.url_rules import judge_urls

#: Host, start of the path, and what to do with the URLs they fit.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and comments."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark, exact or edited."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, tables_dir, "documents")
    return judge_quality(documents, fit_rules(documents, read_table(spark, tables_dir, "labels")))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document and the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "text")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, kept from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels that aren't held out."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out(F.col("doc_id")))))
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known forms and strings that pass for random."""
    documents = read_table(spark, tables_dir, "documents")
    return scan_secrets(documents, randomness_cutoffs(documents))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle proof of every document, tried on texts of which a fifth were changed to lower case."""
    documents = read_table(spark, tables_dir, "documents")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, record_digest(*(lower if c == "text" else F.col(c) for c in RECORD)))
    proofs = merkle_proofs(documents.withColumn("found", changed), "found")
    proofs = proofs.withColumn("folded_root", fold(F.coalesce("found", "leaf"), F.col("path")))
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return proofs.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", verified)


def item_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as repeats of earlier documents, and a digest of the rest."""
    rest = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
