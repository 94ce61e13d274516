"""A quality score for documents, by a factorisation machine.

The inputs of a document are its words, hashed into a fixed number of buckets,
and statistics of its text and its stated length, each cut into bins.  A
factorisation machine weighs every input and, through a short vector per input,
every pair of inputs.  The sum over all pairs of x_i x_j (v_i . v_j) is half of
the square of the sum less the sum of the squares, so a document costs time in
proportion to its distinct words.

The model is fitted on a bounded number of labelled documents, chosen by a hash
of their ids, by stochastic gradient steps.  Null texts count as empty; they and
documents without a stated length get a score like any other.  Every input row
gives one output row.  Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import word_codes

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
FACTORS = 4
BINS = 16
#: Most labelled documents the model is fitted on.
LABELLED_ROWS = 8_000
EPOCHS = 12
BATCH = 128
CHARS_AT_ONCE = 1_000_000

#: Sets of bytes whose share in a text is a statistic.
BYTE_SETS = (b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"\n", b" \t", b"@/_=+~^{}[]\\")
_IN_SET = np.array([[b in s for s in BYTE_SETS] for b in range(256)], float)
STATISTICS = len(BYTE_SETS) + 5


def statistics(text: str, words: np.ndarray, n_distinct: int, stated_length: int | None) -> np.ndarray:
    raw = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(raw, minlength=256) @ _IN_SET / max(1, len(raw))
    n = len(words)
    lines = text.split("\n")
    return np.array(
        [*shares, n_distinct / max(1, n), len(raw) / max(1, n), np.log1p(n), len(set(lines)) / len(lines), -1.0 if stated_length is None else np.log1p(max(0, stated_length))]
    )


@dataclass
class Inputs:
    """Word buckets of several documents one after the other, how many each has, and the statistics."""

    buckets: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray


def inputs_of(texts: list[str | None], lengths: list[int | None]) -> Inputs:
    words = word_codes(texts)
    distinct = [np.unique(w >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for w in words]
    sizes = np.array([len(b) for b in distinct], np.int64)
    numbers = [statistics(t or "", w, len(np.unique(w)), n) for t, w, n in zip(texts, words, lengths)]
    return Inputs(np.concatenate([np.zeros(0, np.int32), *distinct]), sizes, np.array(numbers).reshape(-1, STATISTICS))


class FactorisationMachine:
    def __init__(self, edges: np.ndarray, seed: int = 1):
        """``edges``: for each statistic, the borders of its bins."""
        self.edges = edges
        n = BUCKETS + STATISTICS * BINS
        self.bias = 0.0
        # The first column weighs an input by itself, the others are its vector.
        self.weights = np.random.default_rng(seed).normal(0, 0.01, (n, 1 + FACTORS))
        self.weights[:, 0] = 0

    def sparse(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, input and value of all inputs that aren't 0."""
        n = len(x.sizes)
        bins = np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.numbers.T)], axis=1)
        columns = (BUCKETS + np.arange(STATISTICS) * BINS + bins).reshape(-1)
        rows = np.concatenate([np.repeat(np.arange(n), x.sizes), np.repeat(np.arange(n), STATISTICS)])
        values = np.concatenate([np.repeat(1 / np.sqrt(np.maximum(x.sizes, 1)), x.sizes), np.ones(n * STATISTICS)])
        return rows, np.concatenate([x.buckets, columns]), values

    def _sums(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Per document the weighted inputs added up, and the vectors' squares."""
        parts = self.weights[columns] * values[:, None]
        add = lambda p: np.stack([np.bincount(rows, c, n) for c in p.T], axis=1)
        return add(parts), np.bincount(rows, (parts[:, 1:] ** 2).sum(1), n)

    def _probability(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        z = self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, x: Inputs) -> np.ndarray:
        sparse = self.sparse(x)
        return self._probability(*self._sums(*sparse, len(x.sizes)))

    def fit(self, x: Inputs, labels: np.ndarray, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adaptive gradient steps on the logistic loss."""
        rows, columns, values = self.sparse(x)
        order = np.argsort(rows, kind="stable")
        rows, columns, values = rows[order], columns[order], values[order]
        starts = np.searchsorted(rows, np.arange(len(labels) + 1))
        seen = np.full_like(self.weights, 1e-2)
        random = np.random.default_rng(2)
        for _ in range(EPOCHS):
            shuffled = random.permutation(len(labels))
            for chosen in (shuffled[i : i + BATCH] for i in range(0, len(labels), BATCH)):
                at = np.concatenate([np.arange(starts[k], starts[k + 1]) for k in chosen])
                own = np.repeat(np.arange(len(chosen)), starts[chosen + 1] - starts[chosen])
                c, v = columns[at], values[at]
                sums, squares = self._sums(own, c, v, len(chosen))
                error = self._probability(sums, squares) - labels[chosen]
                slope = np.column_stack([np.ones(len(at)), sums[own, 1:] - self.weights[c, 1:] * v[:, None]]) * (error[own] * v)[:, None]
                used, where = np.unique(c, return_inverse=True)
                gradient = np.stack([np.bincount(where, s) for s in slope.T], axis=1) / len(chosen) + decay * self.weights[used]
                seen[used] += gradient**2
                self.weights[used] -= rate * gradient / np.sqrt(seen[used])
                self.bias -= rate * error.mean()


def _inputs_frame(documents: DataFrame) -> DataFrame:
    """The inputs of each document, for collecting a bounded number of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = inputs_of(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist())
            offsets = pa.array(np.concatenate([[0], np.cumsum(x.sizes)]), pa.int32())
            buckets = pa.ListArray.from_arrays(offsets, pa.array(x.buckets))
            yield pa.record_batch([batch.column("label"), buckets, pa.array(x.numbers.tolist(), pa.list_(pa.float64()))], ["label", "buckets", "numbers"])

    return documents.mapInArrow(run, "label double, buckets array<int>, numbers array<double>")


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> FactorisationMachine:
    """Fit on at most ``max_rows`` rows of ``labels`` (doc_id, quality 0 or 1)."""
    usable = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled = documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    table = _inputs_frame(labelled.select("label", "text", F.col("n_chars").cast("long").alias("n_chars"))).toArrow()
    if not len(table):
        machine = FactorisationMachine(np.zeros((STATISTICS, 0)))
        machine.weights[:] = 0
        return machine
    buckets, numbers = table["buckets"].combine_chunks(), np.array(table["numbers"].to_pylist())
    x = Inputs(buckets.values.to_numpy(), np.diff(buckets.offsets.to_numpy()).astype(np.int64), numbers)
    machine = FactorisationMachine(np.quantile(numbers, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T)
    machine.fit(x, table["label"].to_numpy())
    return machine


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """(doc_id, score): how likely each text is of quality 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths = batch.column("text").to_pylist(), batch.column("n_chars").to_pylist()
            scores, first, size = [], 0, 0
            for row, text in enumerate(texts):
                size += len(text or "")
                if size >= CHARS_AT_ONCE or row == len(texts) - 1:
                    scores.append(machine.score(inputs_of(texts[first : row + 1], lengths[first : row + 1])))
                    first, size = row + 1, 0
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars")).mapInArrow(run, f"doc_id {kind}, score double")
