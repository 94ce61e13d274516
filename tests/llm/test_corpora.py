"""Operators on whole corpora, against brute force on small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.decontaminate import allowed_edits, closest_place, drop_contaminated, find_items
from rillet.llm.quality_model import fit_quality, score_quality
from rillet.llm.quality_rules import fit_rules, judge_quality
from rillet.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_links
from rillet.llm.words import word_codes

R = random.Random(3)
WORDS = ["".join(R.choice("abcdefghij") for _ in range(R.randint(2, 9))) for _ in range(500)]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int) -> str:
    return " ".join(R.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in texts], DOCUMENTS)


def groups(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    """The least id reachable from each id."""
    low = {i: i for i in ids}
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_fingerprint_matches_its_definition():
    for text in ["One", "One two", prose(400), "é " + prose(5).upper()]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" \n") == 0


def test_links_join_all_close_fingerprints_and_no_others(spark):
    values = [R.getrandbits(64) for _ in range(60)]
    values += [v ^ 1 << R.randrange(64) ^ 1 << R.randrange(64) for v in values] + [values[0] ^ 7 << k for k in range(30)]
    signed = sorted({v - (v >> 63 << 64) for v in values})
    found = near_links(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert all(near(*link) for link in found)
    assert groups([tuple(x) for x in found], signed) == groups([p for p in combinations(signed, 2) if near(*p)], signed)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 50)] + [(3, i) for i in range(60, 90)] + [(7, 7), (9, 8), (8, 9)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups(links, sorted({i for link in links for i in link}))
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_one_document_of_each_group_stays(spark):
    text = prose(3000)
    texts = [(5, text), (4, text), (9, text.replace(" ", "\n")), (6, prose(300)), (7, None), (8, ""), (6, "repeated id"), (6, "repeated id"), (None, "no id")]
    docs = frame(spark, texts)
    found = near_duplicates(docs.withColumn("bits", F.lit(0))).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id in (4, 5, 7, 8, 9)} == {(4, 4), (5, 4), (9, 4), (7, 7), (8, 7)}
    assert {r.fingerprint for r in found if r.doc_id in (7, 8)} == {"0" * 16}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 4), (False, 6), (False, 6), (False, 7), (True, 0)]
    assert keep_one_of_each(docs.limit(0)).isEmpty()


def test_different_texts_that_share_an_id_are_told_apart(spark):
    copied, first, second = prose(300), prose(300), prose(300)
    docs = frame(spark, [(1, copied), (2, copied), (2, first), (3, first), (3, second)])
    assert sorted((r.doc_id, r.text) for r in keep_one_of_each(docs).collect()) == sorted([(1, copied), (2, first), (3, second)])


def plain_edits(item, words, anywhere: bool):
    """The edit distance of ``item`` to all of ``words``, or the least to any stretch of them."""
    row = [0] * (len(words) + 1) if anywhere else list(range(len(words) + 1))
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row) if anywhere else row[-1]


def test_closest_place_matches_plain_edit_distance():
    for _ in range(60):
        item, words = (np.array([R.randrange(4) for _ in range(R.randint(1, n))], np.uint64) for n in (9, 25))
        edits, start, end = closest_place(item, words)
        assert edits == plain_edits(item.tolist(), words.tolist(), True)
        assert edits == plain_edits(item.tolist(), words[start:end].tolist(), False)


def test_edited_items_are_found_and_clean_documents_left_alone(spark):
    items = [(i, prose(R.randint(12, 60))) for i in range(40)]
    texts, planted = [], {}
    for i in range(200):
        words = prose(R.randint(50, 400)).split()
        if i % 2:
            item_id, item = items[i % 40]
            edited = item.split()
            for at in R.sample(range(len(edited)), allowed_edits(len(edited)) // 2):
                edited[at] = "changed"
            at = R.randrange(len(words) + 1)
            words[at:at] = edited
            planted[i] = item_id
        texts.append((i, " ".join(words)))
    docs = frame(spark, [*texts, (500, None), (501, ""), (None, items[0][1])])
    benchmark = spark.createDataFrame([*items, (98, None), (99, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()}
    assert len(found & set(planted.items())) >= 0.97 * len(planted)
    assert found <= {*planted.items(), (None, 0)}
    in_blocks = {(r.doc_id, r.item_id) for r in find_items(docs, benchmark, items_at_once=15).collect()}
    assert len(in_blocks ^ found) <= 4
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {500, 501, *(i for i, _ in texts)} - {d for d, _ in found}
    assert find_items(docs, benchmark.limit(0)).isEmpty() and find_items(docs.limit(0), benchmark).isEmpty()


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    items = [(1, "Blue Whale"), (2, "什么是机器学习，请举一个简单的例子说明"), (3, "ok"), (4, "two word item here")]
    texts = ["the blue, whale! blue whale", "他问：什么是机器学习，请举两个简单的例子说明。", "ok", "two word item", None, "机器学习"]
    found = find_items(frame(spark, [*enumerate(texts)]), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.edits) for r in found} == {(0, 1, 1, 0), (1, 2, 3, 1), (2, 3, 0, 0)}
    clean = drop_contaminated(frame(spark, [*enumerate(texts)]), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r.doc_id for r in clean.collect()) == [0, 2, 3, 4, 5]


def labelled(spark, n: int):
    """Made-up good prose, and bad texts full of symbols."""
    texts = [(i, prose(R.randint(40, 200)) if i % 4 else " # ".join(prose(60).split())) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id long, quality int")
    return frame(spark, texts), labels


def test_rules_reject_bad_documents_only(spark):
    docs, labels = labelled(spark, 400)
    rules = fit_rules(docs, labels.where("doc_id < 200"))
    assert rules and all(r.kept == (r.doc_id % 4 > 0) for r in judge_quality(docs, rules).where("doc_id >= 200").collect())
    assert fit_rules(docs, labels.limit(0)) == []


def test_scores_tell_held_out_documents_apart(spark):
    docs, labels = labelled(spark, 400)
    odd = frame(spark, [(900, None), (901, ""), (None, "x")])
    model = fit_quality(docs, labels.where("doc_id < 200"))
    scores = score_quality(docs.union(odd), model).collect()
    assert len(scores) == 403 and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scores if r.doc_id is not None and 200 <= r.doc_id < 400)
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_word_codes_tell_words_apart():
    long = "a" * 70_000
    first, none, empty, second = word_codes([f"The cat, the {long} é", None, "", f"cat {long}b THE"])
    assert len(first) == 5 and len(none) == len(empty) == 0
    assert first[0] == first[2] == second[2] and first[1] == second[0] and first[3] != second[1]
