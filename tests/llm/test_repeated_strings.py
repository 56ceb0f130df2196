"""Removed strings equal those found by comparing all strings of the given length."""

import random
from collections import Counter

import pytest

from shortfall.llm import repeated_strings
from shortfall.llm.repeated_strings import without_repeated_strings

WINDOW = 130


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + WINDOW] for t in data for i in range(len(t) - WINDOW + 1))
    rows = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - WINDOW + 1):
            if seen[t[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = b"\1" * WINDOW
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(t), len(t) - len(kept), spans, kept))
    return rows


def invented_texts(seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (WINDOW - 2, WINDOW, WINDOW + 1, 300, 700)]
    texts = [None, "", "short", "=" * 400, "ab" * 300, "=" * 131, *shared[3:], shared[4]]
    for _ in range(60):
        text = prose(rng.randrange(200)) + rng.choice(shared) + prose(rng.randrange(150)) + rng.choice(shared)
        for _ in range(rng.choice([0, 0, 1, 2])):  # near copies
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["x", "", "yz"]) + text[at + 1 :]
        texts.append(text)
    return texts


@pytest.mark.parametrize("stretch", [None, 256])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, stretch):
    if stretch:
        monkeypatch.setattr(repeated_strings, "STRETCH_BYTES", stretch)
    texts = invented_texts(stretch or 1)
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, first int").repartition(3)
    got = [tuple(r)[1:] for r in without_repeated_strings(docs, WINDOW).orderBy("doc_id").collect()]
    assert [(*r[:3], bytes(r[3])) for r in got] == brute(texts)


def test_no_texts(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string"), WINDOW).count() == 0
