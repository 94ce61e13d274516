"""Ranked lexical search: for each query, the documents that its terms fit best.

A document's score adds up, over the query's different terms, the weight of the
term (rare terms weigh more) times its impact (how often the document has it,
for the document's length).  Weights and impacts are whole numbers, so scores
are exact and alike on every cluster.

Scoring every document exactly would be slow.  So each document is folded into a
sketch: its terms are hashed onto a fixed number of coordinates, and each
coordinate keeps the greatest impact that falls on it.  Looking a query's terms
up in the sketch gives a score that is never below the true one.  Documents are
scored exactly in descending order of these bounds, until the next bound is
below the worst of the best documents found so far.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only ASCII letters lose their case.  Null texts have no terms and are never
found.  Documents without id count in the statistics but are not ranked.
Repeated documents are ranked each, repeated queries once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.words import WORD_BYTES, byte_codes, slices

COORDINATES = 2048
BEST = 10
#: Queries answered in one pass over the documents; more queries take more passes.
QUERIES_AT_ONCE = 1_000
#: Documents scored exactly before the bound is looked at again.
RESCORED_AT_ONCE = 16

DOCUMENTS, TERMS, HOLDING = 0, 1, 2


def terms(texts: list[str | None]) -> list[np.ndarray]:
    return byte_codes([(t or "").encode().lower() for t in texts], WORD_BYTES)


def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All codes in one array, and the document of each."""
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _frequencies(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.diff(np.r_[starts, len(keys)])


class Vocabulary:
    """The terms of all queries, in order."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        self.prefixes = np.zeros(1 << 20, bool)
        self.prefixes[self.codes >> np.uint64(44)] = True

    def pairs(self, codes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """document * size + term for each pair of both that occurs, and how often."""
        near = np.flatnonzero(self.prefixes[codes >> np.uint64(44)])
        at = np.searchsorted(self.codes, codes[near])
        known = self.codes[np.minimum(at, len(self.codes) - 1)] == codes[near]
        return _frequencies(documents[near[known]] * len(self.codes) + at[known])


def term_statistics(documents: DataFrame, vocabulary: Vocabulary) -> tuple[int, int, np.ndarray]:
    """The documents with terms, the terms in all of them, and for each term of the vocabulary the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, total, holding = 0, 0, np.zeros(len(vocabulary.codes), np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                parts = terms(texts)
                pairs, _ = vocabulary.pairs(*_flat(parts))
                holding += np.bincount(pairs % len(holding), minlength=len(holding))
                filled, total = filled + sum(len(p) > 0 for p in parts), total + sum(map(len, parts))
        held = np.flatnonzero(holding)
        kind = np.r_[DOCUMENTS, TERMS, np.full(len(held), HOLDING)]
        yield pa.record_batch([pa.array(kind), pa.array(np.r_[0, 0, held]), pa.array(np.r_[filled, total, holding[held]])], ["kind", "term", "n"])

    counts = documents.select("text").mapInArrow(run, "kind long, term long, n long").groupBy("kind", "term").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(len(vocabulary.codes), np.int64)
    held = counts[counts.kind == HOLDING]
    holding[held.term] = held.n
    return int(counts.n[counts.kind == DOCUMENTS].sum()), int(counts.n[counts.kind == TERMS].sum()), holding


class Searcher:
    """Ranks documents for a bounded list of queries, given the statistics of all documents."""

    def __init__(self, queries: list[np.ndarray], vocabulary: Vocabulary, filled: int, total: int, holding: np.ndarray, best: int):
        self.vocabulary, self.filled, self.total, self.best = vocabulary, filled, total, best
        self.weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(h) + 1))) for h in holding], np.int64)
        self.queries = [np.searchsorted(vocabulary.codes, np.unique(q)) for q in queries]
        self.lookups = np.zeros((COORDINATES, len(queries)))
        for k, query in enumerate(self.queries):
            np.add.at(self.lookups[:, k], self.coordinate(vocabulary.codes[query]), self.weights[query])

    @staticmethod
    def coordinate(codes: np.ndarray) -> np.ndarray:
        return ((codes >> np.uint64(20)) % np.uint64(COORDINATES)).astype(np.int64)

    def impacts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * lengths * self.filled // self.total))

    def sketches(self, codes: np.ndarray, documents: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each document, the greatest impact on each coordinate.

        Terms are told apart by 44 bits here.  Two that are taken for one have a
        greater impact together, so a bound stays a bound.
        """
        keys, times = _frequencies((documents.astype(np.uint64) << np.uint64(44)) | (codes >> np.uint64(20)))
        of = (keys >> np.uint64(44)).astype(np.int64)
        out = np.zeros((len(lengths), COORDINATES))
        place = of * COORDINATES + (keys % np.uint64(COORDINATES)).astype(np.int64)
        np.maximum.at(out.reshape(-1), place, self.impacts(times, lengths[of]).astype(float))
        return out

    def search(self, texts: list[str | None], ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Update ``found``, the scores and ids of the best documents of each query, by more documents."""
        codes, documents = _flat(terms(texts))
        lengths = np.bincount(documents, minlength=len(texts))
        bounds = self.sketches(codes, documents, lengths) @ self.lookups
        pairs, times = self.vocabulary.pairs(codes, documents)
        size = len(self.vocabulary.codes)
        points = self.impacts(times, lengths[pairs // size]) * self.weights[pairs % size]
        pairs, points = np.r_[pairs, -1], np.r_[points, 0]
        for k, query in enumerate(self.queries):
            scores, names = found[k]
            least = scores[-1] if len(scores) == self.best else 1
            near = np.flatnonzero(bounds[:, k] >= least)
            near = near[np.argsort(-bounds[near, k], kind="stable")]
            for at in range(0, len(near), RESCORED_AT_ONCE):
                part = near[at : at + RESCORED_AT_ONCE]
                if len(scores) == self.best and bounds[part[0], k] < scores[-1]:
                    break
                wanted = part[:, None] * size + query
                places = np.searchsorted(pairs[:-1], wanted)
                exact = np.where(pairs[places] == wanted, points[places], 0).sum(1)
                scores, names = np.r_[scores, exact], np.r_[names, ids[part]]
                order = np.lexsort((names, -scores))
                order = order[scores[order] > 0][: self.best]
                scores, names = scores[order], names[order]
            found[k] = scores, names


def _answers(documents: DataFrame, queries: list[tuple[int, str]], best: int) -> DataFrame:
    """(query, item_id, doc_id, score): in each task's documents, the best ones for each query."""
    codes = terms([text for _, text in queries])
    vocabulary = Vocabulary(np.concatenate(codes))
    filled, total, holding = term_statistics(documents, vocabulary) if len(vocabulary.codes) else (0, 0, None)
    if not total:
        return documents.sparkSession.createDataFrame([], "query long, item_id long, doc_id long, score long")
    searcher = Searcher(codes, vocabulary, filled, total, holding, best)
    item_ids = np.array([item_id for item_id, _ in queries], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column(1)):
                searcher.search(texts, ids[first : first + len(texts)], found)
        query = np.repeat(np.arange(len(queries)), [len(s) for s, _ in found])
        columns = [query, item_ids[query], *(np.concatenate([f[k] for f in found]) for k in (1, 0))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    ranked = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return ranked.mapInArrow(run, "query long, item_id long, doc_id long, score long")


def _first(rows: DataFrame, best: int, *groups) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= best)


def search(documents: DataFrame, queries: DataFrame, best: int = BEST, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for each of ``queries`` (item_id, text), those with a score above 0."""
    texts = queries.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = max(1, math.ceil(texts.count() / queries_at_once))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    blocks = (sorted(map(tuple, texts.where(part == k).collect())) for k in range(passes))
    # Every task has its own best documents, so those of a query are first cut down in several groups.
    answers = (_first(_answers(documents, block, best), best, "query", F.pmod(F.xxhash64("doc_id"), F.lit(64))) for block in blocks if block)
    whole = [_first(a, best, "query").select("item_id", "rank", "doc_id", "score") for a in answers]
    return reduce(DataFrame.union, whole) if whole else queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
