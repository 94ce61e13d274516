"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it is part of it.

Rows are the leaves of one tree per source, in the order of their ids, and the
tops of these trees are the leaves of a last tree, whose top is the root.  Runs
of 16 neighbours become their parent until one node remains.

A node's place in its tree is written in base 16.  Grouping away one digit
column after the other nests each run into its parent, within blocks of 4,096
leaves, so no row outgrows a few hundred kilobytes however large a source is.
The tops of the blocks are nodes like any other and are nested in turn.  On the
way back, each block is handed the path from its top to the root, and unpacking
it one level at a time gives every leaf its own path.

Null columns count as null, which differs from empty.  Rows without id come
first in their source, and rows without source form a tree of their own.
Repeated rows are leaves each.  An empty table has no rows and no root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import stored
from rillet.sources.batches import number_rows

FAN_OUT = 16
#: Levels nested into one row; a block has FAN_OUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
HEX_DIGITS = 64
#: The siblings left and right of a node, as one text of digests each, for each level from the leaf upwards.
PATH = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 over all values, each with its length in bytes."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda p: F.concat(p["left"], p["right"]))), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def _nested(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, size, block, node): the nodes of each block under its top, a struct within a struct per level."""
    digits = [f"digit{k}" for k in range(levels)]
    place = {d: F.expr(f"rank div {FAN_OUT**k} % {FAN_OUT}") for k, d in enumerate(digits)}
    rows = nodes.withColumns(place | {"block": F.expr(f"rank div {FAN_OUT**levels}"), "node": F.struct("digest", "item")})
    rows = rows.select("tree", "size", "block", *digits, "node").repartition("tree", "block")
    for k, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, F.col("node.digest").alias("digest"), "node")))
        rows = rows.groupBy("tree", "size", "block", *digits[k + 1 :]).agg(run.alias("run"))
        rows = rows.withColumn("digests", F.concat_ws("", "run.digest"))
        # A tree that has come down to one node is complete: the node goes up as it is.
        digest = F.when(F.col("size") > FAN_OUT**k, F.sha2("digests", 256)).otherwise(F.col("digests"))
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), "digests", F.col("run.node").alias("children"))).drop("run", "digests")
    return rows


def _unpacked(blocks: DataFrame, levels: int) -> DataFrame:
    """(tree, digest, item, path, subroot, root): the leaves of each block, with the path of its top carried on."""
    for k in reversed(range(levels)):
        left = lambda i: F.substring(F.col("node.digests"), F.lit(1), i * HEX_DIGITS)
        right = lambda i: F.substring(F.col("node.digests"), (i + 1) * HEX_DIGITS + 1, F.lit(FAN_OUT * HEX_DIGITS))
        step = lambda child, i: F.struct(child.alias("node"), F.struct(left(i).alias("left"), right(i).alias("right")).alias("step"))
        blocks = blocks.select("tree", "size", "path", "subroot", "root", F.explode(F.transform("node.children", step)).alias("c"))
        path = F.when(F.col("size") > FAN_OUT**k, F.concat(F.array("c.step"), "path")).otherwise(F.col("path"))
        blocks = blocks.select("tree", "size", path.alias("path"), "subroot", "root", "c.node")
    return blocks.select("tree", "node.digest", "node.item", "path", "subroot", "root")


def _proofs(nodes: DataFrame, levels: int, complete: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The path of every node (tree, rank, size, digest, item) to the root; ``complete`` goes on from trees of one node."""
    if nodes.where("size > 1").isEmpty():
        return complete(nodes)
    blocks = stored(_nested(nodes, levels), "merkle-blocks")
    size = F.ceil(F.col("size") / FAN_OUT**levels).alias("size")
    tops = blocks.select("tree", F.col("block").alias("rank"), size, "node.digest", F.col("block").alias("item"))
    above = _proofs(tops, levels, complete).select("tree", F.col("item").alias("block"), "path", "subroot", "root")
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
    return _unpacked(both.agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "path", "subroot", "root"))), levels)


def _root(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", "digest", "item", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def merkle_proofs(documents: DataFrame, *carried: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, path, subroot, root) and the ``carried`` columns, for every row."""

    def join_sources(tops: DataFrame) -> DataFrame:
        tops = stored(tops.select("tree", "digest", "item"), "merkle-sources")
        total = tops.count()
        leaves = number_rows(tops, ["tree"], "rank", total=total)
        item = F.struct("tree", "item").alias("item")
        whole = _proofs(leaves.select(F.lit(0).alias("tree"), "rank", F.lit(total).alias("size"), "digest", item), block_levels, _root)
        return whole.select("item.tree", "digest", "item.item", "path", F.col("digest").alias("subroot"), "root")

    item = F.struct("doc_id", *carried).alias("item")
    leaves = stored(documents.select(F.col("source").alias("tree"), "doc_id", record_digest(*map(F.col, RECORD)).alias("digest"), item), "merkle-leaves")
    placed = number_rows(leaves, ["tree", "doc_id", "digest"], "position")
    trees = placed.groupBy(F.col("tree").alias("of")).agg(F.min("position").alias("first"), F.count("*").alias("size"))
    ranked = placed.join(trees, F.col("tree").eqNullSafe(F.col("of"))).withColumn("rank", F.col("position") - F.col("first"))
    proofs = _proofs(ranked.select("tree", "rank", "size", "digest", "item"), block_levels, join_sources)
    return proofs.select("item.doc_id", F.col("digest").alias("leaf"), "path", "subroot", "root", *(f"item.{c}" for c in carried))
