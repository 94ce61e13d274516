"""The dataset manifest, against trees built plainly in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rillet.llm.manifest import RECORD, fold, merkle_proofs, path_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(RECORD)]))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The top, and for each leaf its siblings, level by level."""
    proofs, under, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    sources = sorted({r[1] for r in rows}, key=order)
    trees = []
    for source in sources:
        leaves = sorted(((r[0], plain_leaf(r)) for r in rows if r[1] == source), key=lambda x: (order(x[0]), x[1]))
        trees.append((leaves, *plain_tree([digest for _, digest in leaves])))
    root, above = plain_tree([top for _, top, _ in trees])
    return sorted(
        (str(doc_id), leaf, top, root, sha(proof + siblings))
        for (leaves, top, proofs), siblings in zip(trees, above)
        for (doc_id, leaf), proof in zip(leaves, proofs)
    )


def made_up_rows(sizes: dict) -> list[tuple]:
    r = random.Random(3)
    texts = [None, "", "Ärger 漢字 😀", "plain", "x" * 5000]
    rows = [(i * 7 % 100_003, s, r.choice(["en", None]), r.choice([None, 5]), r.choice(texts), "unused") for s, n in sizes.items() for i in range(n)]
    return [*rows, (None, "b", None, None, None, None), *rows[:2]]


@pytest.mark.parametrize("sizes, levels", [({"b": 300, None: 16, "Z": 1, "ä": 17, "": 5}, 1), ({f"s{i}": 1 + i % 3 for i in range(40)} | {"b": 600}, 2), ({"b": 20}, 3)])
def test_proofs_match_plain_trees(spark, sizes, levels):
    rows = made_up_rows(sizes)
    proofs = merkle_proofs(spark.createDataFrame(rows, SCHEMA), "text", block_levels=levels)
    found = proofs.select("*", path_digest(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in found) == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_single_documents_and_empty_tables(spark):
    one = [(1, "a", "en", 1, "x", None)]
    row = merkle_proofs(spark.createDataFrame(one, SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == plain_leaf(one[0]) and row.path == []
    two = merkle_proofs(spark.createDataFrame([*one, (2, "b", "en", 1, "x", None)], SCHEMA)).collect()
    assert len({r.root for r in two}) == 1 and all(r.leaf == r.subroot != r.root for r in two)
    assert merkle_proofs(spark.createDataFrame([], SCHEMA)).isEmpty()
