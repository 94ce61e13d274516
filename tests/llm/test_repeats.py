"""Removal of repeated passages and the index behind it, against plain searches."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm.fm_index import FMIndex
from rillet.llm.repeats import least, remove_repeats
from rillet.llm.words import spans


def plain_removal(documents: list[tuple], window: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in documents]
    first: dict[tuple, int] = {}
    for (doc_id, _), w in zip(documents, words):
        for i in range(len(w) - window + 1 if doc_id is not None else 0):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(documents, words):
        gone = set()
        for i in range(len(w) - window + 1 if doc_id is not None else 0):
            if first[tuple(w[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        out.append((str(doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def made_up(n: int, window: int) -> list[tuple]:
    """Texts with shared passages of about a window, copies, edited copies and odd white space."""
    r = random.Random(5)
    prose = lambda k: [r.choice("abcdefghijklmnopqrstuvwxyzäé") * r.randint(1, 3) for _ in range(k)]
    passages = [prose(window + r.randint(-2, 20)) for _ in range(6)]
    documents = []
    for _ in range(n):
        words = prose(r.randint(0, 80))
        for _ in range(r.randint(0, 3)):
            at = r.randint(0, len(words))
            words[at:at] = r.choice(passages)
        documents.append(r.choice([" ", "\n", "\x0b ", " \t"]).join(words))
    documents += documents[:10] + [d.replace("a", "A", 1) for d in documents[:20]] + [None, "", " \n", "x " * 300, "x " * 500, "one\x85two\xa0three"]
    ids = r.sample(range(10 * len(documents)), len(documents))
    return [*zip(ids, documents), (None, documents[0]), (None, None), (ids[1], documents[1]), (ids[2], documents[3])]


@pytest.mark.parametrize("window, shard_words", [(50, 250_000), (20, 300), (5, 1000)])
def test_removal_matches_a_plain_search(spark, window, shard_words):
    documents = made_up(120, window)
    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"row": F.lit("x"), "spans": F.lit(1)}).repartition(3)
    found = remove_repeats(frame, window, shard_words).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == plain_removal(documents, window)


def test_text_ids_and_tables_without_repeats(spark):
    text = " ".join(map(str, range(60)))
    named = spark.createDataFrame([("b", text), ("a", text), ("c", "short")], "doc_id string, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeats(named).collect()} == {("a", 0), ("b", 60), ("c", 0)}
    assert remove_repeats(named.limit(0)).isEmpty()
    assert remove_repeats(named.where("doc_id = 'a'")).first().text == text


def test_index_finds_all_full_stretches():
    r = np.random.default_rng(0)
    for longest in (1, 3, 5) * 30:
        texts = [r.integers(0, 4, r.integers(1, 15)).astype(np.uint64) for _ in range(r.integers(1, 6))]
        owners, patterns = r.integers(0, 9, len(texts)), r.integers(0, 5, (4, 12)).astype(np.uint64)
        found = FMIndex(texts, owners, longest).search(patterns)
        for (row, at), owner in np.ndenumerate(found):
            wanted = patterns[row, at : at + longest].tolist()
            holders = [o for t, o in zip(texts, owners) for i in range(len(t) - longest + 1) if t[i : i + longest].tolist() == wanted]
            assert owner == (min(holders) if holders and at + longest <= 12 else -1)


def test_hashes_and_minima_of_neighbours():
    values = np.random.default_rng(1).integers(0, 3, 200).astype(np.uint64)
    for n in (1, 2, 7, 12, 50):
        hashes = spans(values, n)
        stretches = [tuple(values[i : i + n]) for i in range(len(values) - n + 1)]
        assert len(hashes) == len(stretches) and len(set(zip(hashes.tolist(), stretches))) == len(set(stretches)) == len(set(hashes.tolist()))
        assert least(values, n).tolist() == [min(s) for s in stretches]
    assert len(spans(values[:3], 5)) == 0
