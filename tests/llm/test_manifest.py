"""The Merkle manifest against trees built in plain Python. All documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paysift.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def documents(count: int) -> list[tuple]:
    lang = [None, "de", "en", "en", "én"]
    return [(3 * k, None if k % 5 else "web", lang[k % 5] if k else "", k, f"text {k} é" if k % 7 else None, "clash", 9) for k in range(count)]


@pytest.mark.parametrize("count", [1, 2, 40, 1500])
def test_proofs_lead_to_the_root(spark, count):
    rows = documents(count)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {row.doc_id: row for row in manifest.document_proofs(frame, {"text": F.when(F.col("doc_id") % 2 == 1, "other").otherwise(F.col("text"))}).collect()}
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    subroots = {lang: root([leaf(row) for row in trees[lang]]) for lang in sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))}
    top = root(list(subroots.values()))
    assert len(got) == count
    for row in rows:
        found = got[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf(row), subroots[row[2]], top)
        assert manifest.fold(found.leaf, found.proof) == top
        assert found.verified == (row[0] % 2 == 0)
        if not found.verified:
            assert found.folded_root == manifest.fold(leaf((*row[:4], "other")), found.proof) != top


def test_report_and_odd_tables(spark):
    rows = [(1, "a", "en", 1, "x", "", 0), (2, "a", "en", 1, "y", "", 0), (3, "a", "en", 1, "z", "", 0)]
    first, second, third = map(leaf, rows)
    got = {row.doc_id: row for row in manifest.proof_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    pair, lone = digest(first, second), digest(third)
    assert got[1].root == got[1].subroot == digest(pair, lone)
    assert [got[k].proof_sha256 for k in (1, 2, 3)] == [digest(second, lone), digest(first, lone), digest(pair)]
    repeated = spark.createDataFrame([rows[0], rows[0], (None, *rows[1][1:])], SCHEMA)
    assert [row.verified for row in manifest.document_proofs(repeated).collect()] == [True] * 3
    assert manifest.document_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
