"""Operators on texts against brute force, on rows made up for the tests."""

import collections
import hashlib
import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shortfall.llm import bpe, decontamination, near_duplicates, repeated_passages


def _words(text, fold=True):
    data = (text or "").encode()
    return (data.lower() if fold else data).split()


def _shingles(text, size):
    own = _words(text)
    return {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} or ({tuple(own)} if own else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(make_docs, corpus, size):
    sets = [_shingles(t, size) for t in corpus]
    component = list(range(len(corpus)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = near_duplicates.near_duplicate_groups(make_docs(corpus), shingle_words=size).collect()
    assert sorted(tuple(r) for r in got) == [(k, len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, component))]


def test_repeated_passages_equal_all_windows(make_docs, corpus):
    words = [_words(t, fold=False) for t in corpus]
    seen = collections.Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    expected = []
    for doc, own in enumerate(words):
        gone = {j for k in range(len(own) - 34) if seen[tuple(own[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected.append((doc, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    assert sorted(tuple(r) for r in repeated_passages.without_repeats(make_docs(corpus)).collect()) == expected


def test_encoding_equals_the_tokenizers_library(make_docs, corpus, tokenizer_path):
    rng = random.Random(2)
    pieces = [" ", "  ", "\n", "\t", "a", "the", "'s", "12", "é", "日本", "<|endoftext|>", "!", "-", " ", "\x85", "😀", "İ"]
    texts = corpus + ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(400)]
    library = Tokenizer.from_file(tokenizer_path)
    docs = make_docs(texts)
    found = {r["doc_id"]: r for r in bpe.encode_texts(docs, tokenizer_path).collect()}
    digests = {r["doc_id"]: r for r in bpe.encoding_digests(docs, tokenizer_path).collect()}
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[k]["ids"] == ids and found[k]["decoded"]
        back = library.decode(ids, skip_special_tokens=False)
        assert tuple(digests[k])[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                         hashlib.sha256(back.encode()).hexdigest())


def test_long_words_leave_the_transducer_early(tokenizer_path):
    transducer = bpe.Transducer(bpe.Vocabulary(tokenizer_path))
    word = "".join(random.Random(3).choices("aeihtnsr", k=20_000)).encode()
    read = []
    stream = transducer.tokens(read.append(k) or word[k : k + 500] for k in range(0, len(word), 500))
    first = next(stream)
    assert read[-1] < 4_000
    assert [first, *stream] == Tokenizer.from_file(tokenizer_path).encode(word.decode()).ids


def test_encoding_holds_little_text_at_once(make_docs, tokenizer_path):
    """Made-up words, nearly all different, as one batch of 2 MB: what a task holds stays far below their tokens."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abdeiklnorst", k=8)) for _ in range(450)) for _ in range(500)]
    runs = []
    docs = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda run, _: runs.append(run)))
    make_docs([])  # columns need a session
    bpe.encode_texts(docs, tokenizer_path)
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    rows = sum(out.num_rows for out in runs[0](iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 500 and peak < 170_000_000


def test_benchmark_passages_equal_all_pairs(spark, make_docs, corpus):
    items = [" ".join(corpus[k].split()[3 : 3 + n]) for k, n in enumerate((6, 9, 14, 30, 27))] + ["one", None, ""]
    hidden = corpus + [corpus[20] + "\n" + items[3].upper().replace(" ", "!! ") + " " + corpus[21]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    plain = [t and t.replace("!!", "") for t in hidden]
    expected = {(d, i) for i, item in enumerate(items) for d, t in enumerate(plain)
                if _shingles(item, 5) and 100 * len(_shingles(item, 5) & _shingles(t, 5)) >= 80 * len(_shingles(item, 5))}
    got = decontamination.benchmark_passages(make_docs(hidden), benchmark).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_short_benchmark_items_are_found_inside_long_texts(spark, make_docs, corpus):
    items = ["Quux", "quux zab", "zab foo bar", "foo bar quux zab", "five words make one shingle", "six words make just two shingles"]
    texts = [f"{corpus[k % 60]} {items[k % 6]}, {corpus[(k + 1) % 60]}" for k in range(300)] + ["quux", "foo bar"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = [f" {' '.join(t.lower().replace(',', '').split())} " for t in texts]
    expected = sorted((d, i) for d, t in enumerate(words) for i, item in enumerate(items) if f" {item.lower()} " in t)
    got = decontamination.benchmark_passages(make_docs(texts), benchmark).select("doc_id", "item_id").collect()
    assert sorted(tuple(r) for r in got) == expected


def test_empty_tables_give_empty_results(spark, make_docs, tokenizer_path):
    none = make_docs(["x"]).where(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicate_groups(none), repeated_passages.without_repeats(none),
                   bpe.encode_texts(none, tokenizer_path), decontamination.benchmark_passages(none, benchmark)):
        assert result.count() == 0
