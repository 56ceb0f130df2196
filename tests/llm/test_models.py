"""Learned operators on held-out rows, vectors and shards against brute force; all rows are made up."""

import collections
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from shortfall.llm import embedding_duplicates, language_model, quality, secret_scan, sharding, toxicity
from shortfall.llm.bpe import Vocabulary

FIELDS = [f"w{k}" for k in range(300)]


def _texts(n, seed, extra):
    rng = random.Random(seed)
    texts, labels = [], []
    for k in range(n):
        own = rng.choices(FIELDS, k=rng.randint(20, 80))
        labels.append(int(k % 5 == 0))
        if labels[-1]:
            own[rng.randrange(len(own))] = own[0] = rng.choice(extra)
        texts.append(" ".join(own))
    return texts, labels


def test_toxic_words_are_found_in_held_out_texts(spark, make_docs):
    texts, toxic = _texts(900, 1, ["grublik", "snarfit"])  # invented insults
    docs = make_docs(texts + [None, ""])
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(900, 0)], "doc_id long, toxic int")
    terms = toxicity.learn_toxicity(docs, labels)
    rows = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, terms).collect()}
    held = [k for k in range(900) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert all(rows[k]["predicted"] == toxic[k] for k in held) and rows[900]["predicted"] == rows[901]["predicted"] == 0
    assert toxicity.without_toxic(docs, terms).columns == docs.columns
    unlabelled = toxicity.learn_toxicity(docs, labels.where("false"))
    assert toxicity.toxicity_scores(docs, unlabelled).where("predicted = 1").count() == 0


def test_segments_are_maximal():
    found = toxicity.segments([2, 3, 90], [3.0, 2.0, 4.0], -0.1)
    assert [(a, b) for a, b, _ in found] == [(2, 3), (90, 90)]


def _best_segments(scores, first=0):
    """The definition: the best run first, then the same to its left and right."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    runs = [(sums[a] - sums[b], b - a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not runs or min(runs)[0] >= 0:
        return []
    _, _, a, b = min(runs)
    return _best_segments(scores[:a], first) + [(first + a, first + b - 1)] + _best_segments(scores[b:], first + b)


def test_segments_equal_their_definition():
    rng = np.random.default_rng(11)
    for _ in range(200):
        scores = np.where(rng.random(25) < 0.4, rng.random(25), -0.3)
        places = np.flatnonzero(scores > 0)
        found = toxicity.segments(places.tolist(), scores[places].tolist(), -0.3)
        assert [(a, b) for a, b, _ in found] == _best_segments(scores)


def test_secrets_are_replaced_and_other_numbers_stay(make_docs):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    # Credentials and card numbers invented for the test.
    texts = [f'some words token = "{key()}" and {rng.randrange(10**15, 10**16)} more' for _ in range(200)]
    docs = make_docs(texts + [None, "", "nothing here"])
    forest = secret_scan.learn_secrets(secret_scan.assigned_findings(docs))
    found = secret_scan.find_secrets(docs, forest).collect()
    assert sorted((r["doc_id"], r["start_byte"], r["n_bytes"]) for r in found) == [(k, 20, 40) for k in range(200)]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.without_secrets(docs, forest).collect()}
    assert clean[0] == texts[0][:20] + "[secret]" + texts[0][60:] and clean[200] is None


def test_secrets_are_found_in_all_common_forms(make_docs):
    rng = random.Random(5)
    key = lambda signs, n: "".join(rng.choices(signs, k=n))
    # All credentials here are invented for the test.
    usual = [f'some words token = "{key("0123456789abcdef", 40)}" and more' for _ in range(200)]
    aws, hub = "AKIA" + key("ABCDEFGHIJ", 16), "ghp_" + key("abcdefXYZ0123", 36)
    secrets = [("API_KEY=", "9f86d081884c7d65", ""), ("login password:", "Abc123Def456Ghi789", " ok"), ("password = ", "hunter", ""),
               ("é password: ", "pa55é", " now"), ('{"client_secret": "', "x!y-z", '"}'), ("uses ", aws, " there"),
               ("https://me:", hub, "@example.org/a"), ("SECRET_KEY='", "correcthorse", "'"),
               ('password = "', "correct horse battery staple", '"'), ("postgres://admin:", "S3cretPw99", "@host/x"),
               ("PWD=", "hunter22abc", ""),
               ("-----BEGIN RSA PRIVATE KEY-----\n", "\n".join(key("abcXYZ019+/", 64) for _ in range(12)),
                "\n-----END RSA PRIVATE KEY-----\nmore")]
    others = ["The secret: patience and time", "token = get_token(name)", "password = None", "at 12:30 or x=1", "auth: https://example.org",
              "PWD=/home/me", 'password: "Enter your password here"', "http://example.org:8080/@me", "-----BEGIN PRIVATE KEY----- starts a key"]
    docs = make_docs(usual + ["".join(x) for x in secrets] + others)
    forest = secret_scan.learn_secrets(secret_scan.assigned_findings(docs))
    clean = {r["doc_id"]: r["text"] for r in secret_scan.without_secrets(docs, forest).collect()}
    assert [clean[200 + k] for k in range(len(secrets))] == [a + "[secret]" + b for a, _, b in secrets]
    assert [clean[200 + len(secrets) + k] for k in range(len(others))] == others


def test_grades_are_learned(spark, make_docs):
    rng = random.Random(6)
    grades = [k % 3 for k in range(600)]
    texts = [" ".join(rng.choice(FIELDS) + "!!" * (rng.random() < (0.9, 0.4, 0.0)[g]) for _ in range(60)) for g in grades]
    docs = make_docs(texts + [None])
    model = quality.learn_grades(docs, spark.createDataFrame(list(enumerate(grades[:400])), "doc_id long, grade int"), 3)
    rows = {r["doc_id"]: r for r in quality.graded_documents(docs, model, least=1).collect()}
    assert np.mean([round(rows[k]["expected_grade"]) == grades[k] for k in range(400, 600)]) > 0.95
    assert len(rows) == 601


def test_text_probabilities_count_words_exactly(make_docs, tokenizer_path, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 20)
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices(["th", "er", "on"], k=6)) for _ in range(60)) for _ in range(100)] + [None]
    rows = {r["doc_id"]: r for r in language_model.score_texts(make_docs(texts), tokenizer_path).collect()}
    seen = collections.Counter(w for k, t in enumerate(texts) if zlib.crc32(str(k).encode()) % 10
                               for w in [*(t or "").split(), None])
    total, kinds = sum(seen.values()), len(seen)
    for k, text in enumerate(texts):
        own = [*(text or "").split(), None]
        base = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert abs(rows[k]["base_score"] - base) < 1e-6 * abs(base) and rows[k]["score"] < 0
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(own), sum(seen[w] > 0 for w in own))


def test_attention_model_learns_from_documents_outside_its_start(make_docs, tokenizer_path, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 20)
    monkeypatch.setattr(language_model, "SAMPLE", 0)
    rng = random.Random(9)
    held = [zlib.crc32(str(k).encode()) % 10 == 0 for k in range(200)]

    def score(trained_words):
        texts = [" ".join(["there then"] * 50 if h else rng.choices(trained_words, k=100)) for h in held]
        rows = language_model.score_texts(make_docs(texts), tokenizer_path).where("held_out")
        return rows.agg(F.sum("score")).first()[0]

    assert score(["there", "then"]) > score(["good", "luck"]) + 1


def test_every_training_document_trains_the_attention_model(spark, tokenizer_path):
    vocabulary = Vocabulary(tokenizer_path, language_model.MERGES)
    subwords = language_model.Subwords(vocabulary)
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('there then ', 50) as text")
    before, wanted, scored, _ = language_model.windows(subwords.of_texts(docs.limit(1).toArrow().column("text")))
    for part in range(4):  # any quarter of the documents is enough to learn from
        model = language_model.AttentionModel(subwords.size, subwords.n_starts)
        first = model.log_chances(before, wanted, scored).mean()
        own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)).between(16 * part, 16 * part + 15))
        model = language_model.trained_further(model, own, vocabulary)
        assert model.log_chances(before, wanted, scored).mean() > first + 0.01


def test_a_text_is_nearly_as_likely_as_under_its_best_weight():
    model, counted = np.array([0.5] * 300 + [0.01] * 300), np.array([0.01] * 300 + [0.5] * 300)
    got = language_model.text_chances(model, counted, np.repeat([0, 1], 300), 2)
    best = 300 * np.log10(0.95 * 0.5 + 0.05 * 0.01)
    assert np.all((best - 1 - 1e-9 <= got) & (got <= best))


def test_attention_model_uses_the_text_before(monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 300)
    rng = np.random.default_rng(2)
    texts = [np.tile(rng.permutation(np.arange(1, 9))[:4], 30) for _ in range(200)]  # each repeats its own four ids
    model = language_model.trained(texts[:160], 9)
    before, wanted, scored, owner = language_model.windows(texts[160:])
    assert scored.sum() == 40 * 121 and len(np.unique(owner)) == 40
    found = model.log_chances(before, wanted, scored)
    assert found.mean() > -np.log(8) / 2  # ids alone, without the text before, give -log(8)


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = np.concatenate([centres[rng.integers(0, 40, 300)] + 0.12 * rng.standard_normal((300, 16)),
                              np.repeat(centres[:1], 30, 0)])
    labels = [int(k % 2) for k in range(330)]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(330, None, 1), (331, [0.0] * 16, 1), (332, [float("nan")] * 16, 1), (333, rows[0][1], None),
             (334, [None] + [1.0] * 15, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_duplicates.linked_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    assert [got[k]["n_links"] for k in range(330)] == (linked.sum(1) - 1).tolist()
    assert all(got[k]["kept"] and got[k]["n_links"] == 0 for k in range(330, 335))
    assert embedding_duplicates.linked_vectors(table.where("false")).count() == 0


def test_copies_do_not_hide_links_to_other_groups(spark):
    first, second = np.eye(8)[0], 0.94 * np.eye(8)[0] + np.sqrt(1 - 0.94**2) * np.eye(8)[1]
    rows = [(k, (first if k < 12 else second).tolist(), 1) for k in range(24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_duplicates.linked_vectors(table).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(23, 0)} and sum(r["kept"] for r in got) == 1


def test_rare_pairs_are_found_among_many_single_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 32)  # long sign codes, as a large table has
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    single = unit(rng.standard_normal((4000, 32)))
    aside = rng.standard_normal((60, 32))
    aside = unit(aside - (aside * single[:60]).sum(1, keepdims=True) * single[:60])
    vectors = np.concatenate([single, 0.935 * single[:60] + np.sqrt(1 - 0.935**2) * aside])
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    got = embedding_duplicates.linked_vectors(table).where("n_links > 0").count()
    assert 0.98 * 120 <= got <= 120


def test_shards_are_even_and_without_gaps(make_docs, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 7)
    docs = make_docs([None, "", "é"] * 67).repartition(5)
    places = collections.defaultdict(list)
    for r in sharding.uniform_shards(docs, 8).collect():
        places[r["shard"]].append(r["slot"])
    assert sorted(map(len, places.values())) == [25] * 7 + [26]
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert sharding.uniform_shards(docs.where(F.lit(False)), 8).count() == 0


def test_shards_hold_whole_documents(make_docs):
    docs = make_docs([None, "", "é"] * 20 + ["word " * 5000]).repartition(3)
    written = sharding.uniform_shards(docs, 4)
    assert written.columns == [*docs.columns, "slot", "shard"]
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    files = written.select("shard", F.regexp_extract("_metadata.file_path", "/shard=([0-9]+)/", 1).cast("int").alias("own"))
    assert files.where("shard = own").count() == 61


def test_draws_follow_the_hypergeometric_law(monkeypatch):
    monkeypatch.setattr(sharding, "_NUMPY_LIMIT", 0)
    rng = np.random.default_rng(1)
    draws = np.array([sharding.hypergeometric(rng, 300, 700, 200) for _ in range(20_000)])
    assert abs(draws.mean() - 60) < 0.2 and abs(draws.var() - 200 * 0.3 * 0.7 * 800 / 999) < 1.2
