"""Roots and proofs equal those of a tree that is built at once in memory."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shortfall.llm import merkle


def joined(digests):
    return sha256("".join(digests).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joined(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [2, 12])
def test_every_row_is_proved(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "RUN_LEVELS", levels)
    rng = random.Random(levels)
    parts = [rng.choice([None, "", "en", "en", "en", "fr", "é"]) for _ in range(150)] + ["alone"]
    leaves = [joined([str(k)]) for k in range(len(parts))]
    changed = {3, 70, 150}
    rows = spark.createDataFrame([(p, k, x, joined([x]) if k in changed else x, "extra") for k, (p, x) in enumerate(zip(parts, leaves))],
                                 "part string, doc_id long, leaf string, claim string, root string").repartition(5)
    by_part = {}
    for part, leaf in zip(parts, leaves):
        by_part.setdefault(part, []).append(leaf)
    order = sorted(by_part, key=lambda p: (p is not None, (p or "").encode()))
    root = root_of([root_of(by_part[p]) for p in order])
    got = merkle.prove_rows(rows).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == list(range(len(parts)))
    for row, part, leaf in zip(got, parts, leaves):
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf, root_of(by_part[part]), root)
        assert merkle.folded(leaf, row["proof"]) == root
        assert (row["folded_root"] == root) == (row["doc_id"] not in changed)


def test_null_and_repeated_ids(spark):
    rows = [("en", None, "b", "b"), ("en", 1, "c", "c"), ("en", 1, "a", "a"), ("en", None, "b", "b")]
    got = merkle.prove_rows(spark.createDataFrame(rows, "part string, doc_id long, leaf string, claim string")).collect()
    assert {r["root"] for r in got} == {root_of(["b", "b", "a", "c"])} == {r["folded_root"] for r in got}


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(None, 5, "leaf", "leaf")], "part string, doc_id long, leaf string, claim string")
    assert [tuple(r) for r in merkle.prove_rows(rows).collect()] == [(5, "leaf", "leaf", "leaf", [], "leaf")]
    assert merkle.prove_rows(rows.limit(0)).count() == 0


def test_values_are_coded_with_their_length(spark):
    row = spark.createDataFrame([(12, None, "é")], "a int, b string, c string")
    assert row.select(merkle.row_digest([F.col(c) for c in row.columns])).first()[0] == sha256("2:12-2:é".encode()).hexdigest()
