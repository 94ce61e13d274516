"""Ranked search, against scores of all documents worked out term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import search as ranked
from rillet.llm.search import search

#: Made-up texts with ties, empty ones and letters whose case must stay.
ODD = [None, "", " \n.,;", "É é É", "É", "the the the", "THE", "a-b_c[d]`e", "\x7f漢字 漢字"]


def plain_terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(documents: list[tuple], queries: list[tuple], best: int) -> set[tuple]:
    found = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    filled, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = set()
    for item_id, text in queries:
        scores = []
        for doc_id, counts in found:
            m = 100 - 90 + 90 * counts.total() * filled // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(plain_terms(text)) if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return out


def made_up(n: int) -> tuple[list[tuple], list[tuple]]:
    r = random.Random(8)
    words = [f"w{int(r.paretovariate(0.7))}" for _ in range(4000)]
    prose = lambda longest: " ".join(r.choices(words, k=r.randint(1, longest)))
    documents = [(i, prose(r.choice([5, 60, 3000]))) for i in range(n)]
    documents += [(n + i, text) for i, (_, text) in enumerate(documents[:15])] + [(5000 + i, t) for i, t in enumerate(ODD)] + [(None, "w1 w2"), documents[3]]
    queries = [(i, prose(40)) for i in range(30)] + [(50 + i, t) for i, t in enumerate(ODD)] + [(98, "unheard of")]
    return documents, queries


def test_ranking_matches_plain_scores(spark):
    documents, queries = made_up(400)
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"score": F.lit(1), "rank": F.lit(1)}).repartition(3)
    items = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    expected = plain_search(documents, queries, 10)
    assert {tuple(r) for r in search(docs, items).collect()} == expected
    assert {tuple(r) for r in search(docs, items, queries_at_once=12).collect()} == expected
    assert search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_bounds_are_never_below_scores(monkeypatch):
    monkeypatch.setattr(ranked, "COORDINATES", 8)
    documents, queries = made_up(60)
    codes = ranked.terms([t for _, t in queries])
    vocabulary = ranked.Vocabulary(ranked._flat(codes)[0])
    flat, of = ranked._flat(ranked.terms([t for _, t in documents]))
    lengths = np.bincount(of, minlength=len(documents))
    pairs, _ = vocabulary.pairs(flat, of)
    holding = np.bincount(pairs % len(vocabulary.codes), minlength=len(vocabulary.codes))
    searcher = ranked.Searcher(codes, vocabulary, int((lengths > 0).sum()), int(lengths.sum()), holding, 10)
    bounds = searcher.sketches(flat, of, lengths) @ searcher.lookups
    places = {doc_id: k for k, (doc_id, _) in enumerate(documents[:60])}
    query_places = {item_id: k for k, (item_id, _) in enumerate(queries)}
    scores = [x for x in plain_search(documents, queries, 10_000) if x[2] in places]
    assert scores and all(bounds[places[doc_id], query_places[item_id]] >= score for item_id, _, doc_id, score in scores)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, q in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 2"), items)):
        assert search(d, q).collect() == []
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [(1, 1, 1)]
