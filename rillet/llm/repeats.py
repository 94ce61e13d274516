"""Removing passages of 50 words or more that another document, of smaller id, holds too.

Each window of 50 words is looked for in the other documents.  Only the words
of such windows go; the document that holds a passage first keeps it.

1. The least hash of the short runs of words in a window names the window.
   Names are few, about one per twenty words, and equal windows have the same.
   Stretches of windows whose name no other document has are left out.
2. For the windows that remain, a hash tells which document may hold them first.
   Its stretch goes to a shard, and all stretches that may repeat it follow.
3. Each shard has an FM-index of its first stretches.  The others are streamed
   through it from right to left, which gives the longest match at each word.
   Matches of 50 words with a document of smaller id are reported.

A passage that very many documents share is indexed once.  The stretches that
repeat it are spread over copies of its shard, so no task grows with them.

Words are runs of anything but ASCII white space, told apart by 64-bit hashes.
Null texts have no words.  Documents without id stay whole, and documents of
the same id never remove words from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.fm_index import FMIndex
from rillet.llm.tables import stored
from rillet.llm.words import FILLED_BYTES, byte_codes, slices, spans

WINDOW_WORDS = 50
#: Words of the runs whose least hash names a window.
RUN_WORDS = 12
#: Windows of one stretch, and of one row of a search.
STRETCH, ROW = 4096, 256
#: Words of the stretches indexed, and of those searched for, in one shard.
SHARD_WORDS = 250_000

def least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of the ``n`` values at each place."""
    length = 1
    while 2 * length <= n:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (n - length)], values[n - length :])


def words_of(texts: list[str | None]) -> list[np.ndarray]:
    return byte_codes([(t or "").encode() for t in texts], FILLED_BYTES)


class WindowNames:
    """Names for the windows of a document; equal windows have equal names."""

    def __init__(self, window: int):
        self.window, self.run = window, min(RUN_WORDS, window)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if len(words) < self.window:
            return np.zeros(0, np.int64)
        return least(spans(words, self.run), self.window - self.run + 1).view(np.int64)


def _names(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, row, name): the different names of each document's windows."""
    name = WindowNames(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                names = [np.unique(name(w)) for w in words_of(texts)]
                rows = pa.array(first + np.repeat(np.arange(len(names)), [len(n) for n in names]))
                yield pa.record_batch([batch.column("doc_id").take(rows), batch.column("row").take(rows), pa.array(np.concatenate(names))], ["doc_id", "row", "name"])

    return documents.mapInArrow(run, f"{_ids(documents)}, name long")


def _ids(documents: DataFrame) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, row long"


def _stretches(suspects: DataFrame, window: int) -> DataFrame:
    """(doc_id, row, start, text, windows): stretches of windows with shared ``names``, and a hash of each window."""
    name = WindowNames(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                out = []
                for place, (text, words) in enumerate(zip(texts, words_of(texts)), first):
                    shared = np.isin(name(words), batch.column("names")[place].values.to_numpy())
                    edges = np.flatnonzero(np.diff(np.r_[False, shared, False]))
                    pieces, hashes = text.encode().split(), spans(words, window).view(np.int64)
                    for a, b in zip(edges[::2], edges[1::2]):
                        for start in range(a, b, STRETCH):
                            stop = min(b, start + STRETCH)
                            out.append((place, start, b" ".join(pieces[start : stop + window - 1]).decode(), hashes[start:stop]))
                if out:
                    rows, starts, parts, windows = zip(*out)
                    ids = [batch.column(c).take(pa.array(rows)) for c in ("doc_id", "row")]
                    yield pa.record_batch([*ids, pa.array(starts, pa.int64()), pa.array(parts), pa.array(windows, pa.list_(pa.int64()))], ["doc_id", "row", "start", "text", "windows"])

    return suspects.mapInArrow(run, f"{_ids(suspects)}, start long, text string, windows array<long>")


def _repeats_in_shard(window: int):
    def run(stretches: pa.Table) -> pa.Table:
        indexed, searched = (stretches.filter(pc.equal(stretches.column("role"), role)) for role in ("indexed", "searched"))
        found = []
        if len(indexed) and len(searched):
            # Ids of any type become numbers in the same order.
            ids = pa.concat_arrays([pa.chunked_array(t.column("doc_id")).combine_chunks() for t in (indexed, searched)])
            ranks = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
            index = FMIndex(words_of(indexed.column("text").to_pylist()), ranks[: len(indexed)], window)
            lanes = []
            for row, words in enumerate(words_of(searched.column("text").to_pylist())):
                lanes += ((row, at, words[at : at + ROW + window - 1]) for at in range(0, len(words) - window + 1, ROW))
            patterns = np.zeros((len(lanes), ROW + window - 1), np.uint64)
            for pattern, (_, _, words) in zip(patterns, lanes):
                pattern[: len(words)] = words
            firsts = index.search(patterns)[:, :ROW]
            owners = ranks[len(indexed) :][[row for row, _, _ in lanes]]
            repeated = np.pad((firsts >= 0) & (firsts < owners[:, None]), ((0, 0), (1, 1))).astype(np.int8)
            edges = np.argwhere(np.diff(repeated)).reshape(-1, 2, 2)
            found = [(lanes[lane][0], lanes[lane][1] + a, lanes[lane][1] + b + window - 1) for (lane, a), (_, b) in edges.tolist()]
        rows, firsts, ends = zip(*found) if found else ((), (), ())
        starts = searched.column("start").to_numpy()[list(rows)]
        columns = [searched.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "row")]
        return pa.table([*columns, pa.array(starts + np.array(firsts, np.int64)), pa.array(starts + np.array(ends, np.int64))], ["doc_id", "row", "first_word", "end_word"])

    return run


def _keyed(documents: DataFrame) -> DataFrame:
    """Rows are told apart by doc_id and text."""
    return documents.select("doc_id", F.xxhash64("text").alias("row"), "text")


def repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, row, first_word, end_word): stretches of words that documents of smaller id hold too; they may overlap.

    ``row`` is a hash of the text.
    """
    keyed = _keyed(documents.where("doc_id is not null"))
    names = stored(_names(keyed, window), "window-names")
    shared = names.groupBy("name").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("name")
    # Stored first, so that Spark can split the join for a name or window that very many documents have.
    shared = stored(shared, "shared-names")
    suspects = names.join(shared, "name").groupBy("doc_id", "row").agg(F.collect_set("name").alias("names"))
    stretches = stored(_stretches(keyed.join(suspects, ["doc_id", "row"]), window), "stretches")

    windows = stretches.select("doc_id", "row", "start", F.explode("windows").alias("window"))
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.min_by("start", "doc_id").alias("holder_start"), F.max("doc_id").alias("last"))
    routes = windows.join(stored(earliest.where("holder < last").drop("last"), "shared-windows"), "window")
    role = F.when(F.col("doc_id") > F.col("holder"), "searched").when(F.col("start") == F.col("holder_start"), "indexed").alias("role")
    total = stretches.agg(F.sum(F.size("windows"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("holder", "holder_start"), F.lit(-(-total // shard_words) or 1)).alias("shard")
    routes = stored(routes.select("doc_id", "row", "start", role, shard).where("role is not null").distinct(), "routes")

    texts = stretches.select("doc_id", "row", "start", "text", F.size("windows").alias("n_windows"))
    dealt = routes.join(texts, ["doc_id", "row", "start"])
    searched = routes.where("role = 'searched'").join(texts.drop("text"), ["doc_id", "row", "start"])
    copies = searched.groupBy("shard").agg(F.ceil(F.sum("n_windows") / shard_words).cast("int").alias("copies"))
    dealt = dealt.join(copies, "shard")
    copy = F.when(F.col("role") == "indexed", F.sequence(F.lit(0), F.col("copies") - 1))
    dealt = dealt.withColumn("copy", F.explode(copy.otherwise(F.array(F.pmod(F.xxhash64("doc_id", "row", "start"), "copies").cast("int")))))
    dealt = dealt.select("shard", "copy", "role", "doc_id", "row", "start", "text")
    return dealt.groupBy("shard", "copy").applyInArrow(_repeats_in_shard(window), f"{_ids(keyed)}, first_word long, end_word long")


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document's words that no document of smaller id repeats, joined by one space."""
    found = repeated_spans(documents, window, shard_words).groupBy("doc_id", "row").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                counts, removed, kept = [], [], []
                for text, spans in zip(texts, batch.column("spans")[first : first + len(texts)].to_pylist()):
                    words = (text or "").encode().split()
                    stay = np.ones(len(words), bool)
                    for span in spans or ():
                        stay[span["first_word"] : span["end_word"]] = False
                    counts.append(len(words))
                    removed.append(int(len(words) - stay.sum()))
                    kept.append(b" ".join(words[i] for i in np.flatnonzero(stay)) if removed[-1] else b" ".join(words))
                columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept).cast(pa.string())]
                yield pa.record_batch([batch.column("doc_id")[first : first + len(texts)], *columns], ["doc_id", "n_words", "n_removed", "text"])

    marked = _keyed(documents).join(found, ["doc_id", "row"], "left").select("doc_id", "text", "spans")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, text string")
