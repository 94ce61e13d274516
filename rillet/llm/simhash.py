"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of the text's three-word shingles.  Two fingerprints are linked if they differ
in at most two bits, and documents are grouped by links, however long the chain.

Fingerprints are searched in shards.  The 64 bits are cut into seven blocks.
Two differing bits leave at least five blocks equal, so each fingerprint goes to
one shard for each choice of five blocks, and linked fingerprints meet in one of
them.  The members of a shard differ in at most 19 bits, so a shard never
holds over 2**19 fingerprints, whatever the number of documents.  Every shard
gets a BK-tree: children hang on edges keyed by their distance from the parent,
and a search follows only the edges that the triangle inequality allows.  A
shard's tree stays with the shard's own fingerprints instead of being sent to
every task, because all trees together grow with the corpus.  From each shard
come only the links of a spanning forest, so a large group costs one link per
fingerprint and shard.

Texts are compared whole.  Null texts count as empty; a text without words has
fingerprint 0, which is linked like any other.  A document with null id has a
fingerprint and the component of its group, but names no component; the
component is null if no member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
ROW_KEY = "_row_key"
#: Borders of the seven blocks of bits.
BLOCKS = (0, 10, 19, 28, 37, 46, 55, 64)

_EIGHTHS = np.uint64(0x0101010101010101)
_HASHES_AT_ONCE = 255 * 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, unsigned."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros((8, 8), np.int64)
    hash_of = xxhash.xxh64_intdigest
    for at in range(0, n, _HASHES_AT_ONCE):
        part = words[at : min(n, at + _HASHES_AT_ONCE) + shingle_words - 1]
        shifted = (part[k:] for k in range(min(shingle_words, len(words))))
        hashes = np.array([hash_of(b" ".join(s), SEED) for s in zip(*shifted)], np.uint64)
        starts = np.arange(0, len(hashes), 255)
        for bit in range(8):
            # Eight counters side by side in one number; each holds up to 255.
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EIGHTHS, starts)
            counts[:, bit] += sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int(np.packbits((2 * counts > n).reshape(-1), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of each text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


class BKTree:
    """Numbers by Hamming distance: a node is [value, {distance: child}]."""

    def __init__(self, value: int):
        self.root: list = [value, {}]

    def insert(self, value: int) -> None:
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if (child := node[1].get(distance)) is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored numbers at most ``radius`` bits from ``value``."""
        open_nodes = [self.root]
        while open_nodes:
            stored_value, children = open_nodes.pop()
            distance = (stored_value ^ value).bit_count()
            if distance <= radius:
                yield stored_value
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over the members, unsigned numbers, within ``radius`` bits of each other."""
    tree = BKTree(members[0])
    parent = {members[0]: members[0]}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for value in members[1:]:
        parent[value] = value
        for near in tree.within(value, radius):
            if (a := root(near)) != (b := root(value)):
                parent[b] = a
                links.append((near, value))
        tree.insert(value)
    return links


def near_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join all fingerprints of ``distinct`` (bits) within ``radius`` bits, directly or by a chain."""
    kept = len(BLOCKS) - 1 - radius
    if kept < 1:
        raise ValueError(f"at most {len(BLOCKS) - 2} bits may differ")
    spans = [((1 << b) - (1 << a)) for a, b in zip(BLOCKS, BLOCKS[1:])]
    masks = [sum(c) - (1 << 64 if sum(c) >> 63 else 0) for c in combinations(spans, kept)]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)))
    dealt = distinct.select("bits", F.explode(keys).alias("k")).select(F.xxhash64("k.choice", "k.shared").alias("shard"), "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                new = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
                rest = np.concatenate([rest, new], axis=1)
            shards = rest[0]
            borders = np.flatnonzero(shards[1:] != shards[:-1]) + 1
            starts, ends = np.r_[0, borders], np.r_[borders, len(shards)]
            if batch is not None:  # the last shard may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            links = [x for a, b in zip(starts, ends) if b - a > 1 for x in shard_links(rest[1, a:b].view(np.uint64).tolist(), radius)]
            rest = rest[:, ends[-1] if len(ends) else 0 :]
            if links:
                a, b = np.array(links, np.uint64).view(np.int64).T
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group, named by the least doc_id in it."""
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(first.select("bits"), max_bits))
    named = first.join(groups, first.bits == groups.id, "left").select("bits", "first_id", F.coalesce("component", "bits").alias("group"))
    linked = stored(named, "fingerprint-groups")
    least = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components = linked.join(least, "group").select("bits", "component_id")
    fingerprint_text = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return marked.join(components, "bits").select("doc_id", fingerprint_text, "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies, with all their columns: each group keeps the one of least doc_id.

    Different texts may share a doc_id, so rows are told apart by doc_id and
    text.  Rows alike in both are copies, and one of them stays.  Rows without
    doc_id stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    keyed = documents.withColumn(ROW_KEY, key)
    rows = keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")
    found = stored(near_duplicates(rows, shingle_words, max_bits).select(F.col("doc_id").alias(ROW_KEY), "component_id"), "near-duplicates")
    kept = keyed.join(found.where(F.col(ROW_KEY) != F.col("component_id")).select(ROW_KEY).distinct(), ROW_KEY, "left_anti")
    repeated = found.where(F.col(ROW_KEY).isNotNull()).groupBy(ROW_KEY).count().where("count > 1").select(ROW_KEY)
    if repeated.isEmpty():
        return kept.select(documents.columns)
    single = kept.join(repeated, ROW_KEY, "left_anti").select(documents.columns)
    return single.union(kept.join(repeated, ROW_KEY).dropDuplicates([ROW_KEY]).select(documents.columns))
