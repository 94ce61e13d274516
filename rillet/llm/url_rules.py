"""Judging URLs by a list of rules, with a Bloom filter before the exact join.

A rule names a host and the start of a path.  It fits that host and its
subdomains, and the longest rule that fits wins.  So a URL is listed if one of
its canonical forms is: a parent host with a start of its path.  Most forms of
most URLs aren't listed.  A blocked Bloom filter, in which all bits of a key lie
in one block of 256, drops nearly all of those where they arise; the few that
pass are joined with the list, which removes the false hits.

The filter never grows beyond a fixed size.  A longer list only lets more false
hits through to the join, so the result is exact for any list.

URLs that no rule fits are allowed.  Null URLs, and those without ``://``, have an
empty host and path, which no rule fits.  Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 18
KEYS_PER_BLOCK = 16
LANES = 4
#: Odd multipliers that choose a bit in each of a block's four 64-bit lanes.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _blocks_and_masks(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.astype(np.int64).view(np.uint64)
    masks = np.uint64(1) << ((hashes[:, None] * _MIX) >> np.uint64(58))
    return (hashes % np.uint64(n_blocks)).astype(np.int64), masks


def build_filter(hashes: DataFrame, n_keys: int) -> np.ndarray:
    """A blocked Bloom filter of the 64-bit hashes in the only column: one row of four lanes per block."""
    n_blocks = min(MAX_BLOCKS, n_keys // KEYS_PER_BLOCK + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, masks = _blocks_and_masks(batch.column(0).to_numpy(), n_blocks)
            yield pa.record_batch([pa.array(blocks), *(pa.array(m) for m in masks.view(np.int64).T.copy())], ["block", "m0", "m1", "m2", "m3"])

    bits = hashes.mapInArrow(run, "block long, m0 long, m1 long, m2 long, m3 long")
    merged = bits.groupBy("block").agg(*(F.bit_or(f"m{k}").alias(f"m{k}") for k in range(LANES)))
    lanes = np.zeros((n_blocks, LANES), np.int64)
    for block, *masks in merged.collect():
        lanes[block] = masks
    return lanes.view(np.uint64)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page; ``rules`` has host, path and verdict (allow or block)."""
    spark = pages.sparkSession
    listed = rules.where("host != '' and path is not null and verdict is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    listed = listed.withColumn("key", F.xxhash64("host", "path"))
    shape = listed.agg(
        F.count("*").alias("n"),
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths"),
    ).first()
    lanes = spark.sparkContext.broadcast(build_filter(listed.select("key"), shape["n"]))

    @F.pandas_udf("boolean")
    def maybe_listed(keys: pd.Series) -> pd.Series:
        blocks, masks = _blocks_and_masks(keys.to_numpy(), len(lanes.value))
        return pd.Series(((lanes.value[blocks] & masks) == masks).all(axis=1))

    url = F.col("url")
    split = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    texts = lambda columns: F.array_distinct(F.array(*columns).cast("array<string>"))
    parents = texts(F.substring_index("host", ".", -n) for n in sorted(shape["labels"]))
    starts = texts(F.substring("path", 1, n) for n in sorted(shape["lengths"]))
    forms = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.struct(h.alias("host"), p.alias("path")))))
    # Each page keeps one row without a form, so that it stays if nothing is listed.
    each = split.select("*", F.explode(F.concat(F.array(F.lit(None).cast("struct<host:string,path:string>")), forms)).alias("form"))
    keyed = each.withColumn("key", F.xxhash64("form.host", "form.path"))
    hits = keyed.where(F.col("form").isNull() | maybe_listed("key")).drop("key")
    rule = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    joined = hits.join(rule, (F.col("form.host") == F.col("rule_host")) & (F.col("form.path") == F.col("rule_path")), "left")
    text = F.concat("rule_host", "rule_path")
    best = F.max(F.when(text.isNotNull(), F.struct(F.length(text).alias("n"), F.length("rule_host").alias("h"), text.alias("rule"), F.col("rule_verdict").alias("verdict"))))
    found = joined.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
