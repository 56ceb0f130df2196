"""Secrets in texts: candidates by their form, false findings removed by a random forest.

The forest looks at a candidate's length, how its characters change between
letters and digits, how much of it common words cover, whether it reads like a
path or a known kind of key, and which words stand before it. What is assigned to a
credential's name is a candidate at any length from ``LEAST_ASSIGNED`` on, and so are
passwords in addresses and the bodies of private keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.words import word_blocks

LEAST_LENGTH = 16
LEAST_ASSIGNED = 4
#: Labelled findings and trees that the forest is grown from.
SAMPLE = 20_000
TREES = 25
DEPTH = 7
#: Names that credentials are given in code and settings.
NAMES = ("token", "secret", "password", "passwd", "passphrase", "pwd", "apikey", "api_key", "access_key", "private_key",
         "credential", "auth")
#: Words that long readable names are often made of.
COMMON = ("the", "and", "for", "with", "this", "that", "from", "test", "example", "user", "name", "file", "index",
          "http", "www", "com", "html", "mail", "page", "image", "data", "version", "license")
_CORE = re.compile(r"[A-Za-z0-9_\-+/=.~@:]{%d,}" % LEAST_LENGTH)
_BEFORE = 48
_NAME = r"(?:%s)s?(?:_\w{1,16})?" % "|".join(name.replace("_", "[_-]?") for name in NAMES)
_NAMED = re.compile(_NAME + r"[\"'`\])]{0,3}[ \t]{0,8}$", re.IGNORECASE | re.ASCII)
#: What stands before a credential: its name and a sign, a user in an address, or the head of a private key.
_GIVEN = re.compile(_NAME + r"\W{0,12}[=:]\W{0,12}$|://[^\s/:@]{0,40}:$|PRIVATE KEY(?: BLOCK)?-----\s{0,8}$",
                    re.IGNORECASE | re.ASCII)
_LOGIN = re.compile(r"://[^\s/:@]{0,40}:(?P<password>[^\s/@$<{\[*][^\s/@]{%d,})@" % (LEAST_ASSIGNED - 1), re.ASCII)
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----\s*(?P<key>[^\s-](?:(?!-----).)*)-----END ",
                          re.DOTALL | re.ASCII)
#: A quoted value, or one up to white space or a bracket that is not a call or a lookup.
_VALUE = re.compile(r"[=:]{1,2}>?[ \t]{0,8}(?:([\"'`])(?P<quoted>[^\s\"'`](?:[^\s\"'`]| (?! )){%d,}+)\1|(?P<bare>[^\s\"'`,;<>(){}\[\]&|]{%d,}+)(?![(\[{<]))"
                    % (LEAST_ASSIGNED - 1, LEAST_ASSIGNED), re.ASCII)
#: Keys that services issue with a prefix of their own, and signed web tokens.
_KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"
    r"|glpat-[\w-]{20,}|xox[abeoprs]-[\w-]{10,}|AIza[\w-]{35}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"
    r"|sk-(?=[\w-]*\d)[\w-]{20,}|npm_[A-Za-z0-9]{36}|SG\.[\w-]{16,}\.[\w-]{16,}"
    r"|eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", re.ASCII)


def _features(core: str, before: str) -> list[float]:
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in core]
    n = len(core)
    lowered, near = core.lower(), before.lower()
    counts = np.array([core.count(c) for c in set(core)]) / n
    return [
        n, sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count("d") / n, kinds.count("u") / n,
        float(-(counts * np.log2(counts)).sum()), float(all(c in "0123456789abcdef" for c in lowered)),
        sum(len(w) * lowered.count(w) for w in COMMON) / n, core.count("/") + core.count("."), float("@" in core),
        float(any(name in near for name in NAMES)), float(bool(re.search(r"[=:]\W*$", before))),
        float(bool(re.search(r"[\"'`]$", before))), float(bool(_GIVEN.search(before))), float(bool(_KNOWN.match(core))),
    ]


def _assigned_value(text: str, mark: int) -> tuple[int, int] | None:
    """Place of the value after an equals sign or colon that follows a credential's name or a user in an address."""
    if text.startswith("://", mark):
        login = _LOGIN.match(text, mark)
        return login and login.span("password")
    name = _NAMED.search(text, max(0, mark - _BEFORE), mark)
    if not name or not (found := _VALUE.match(text, mark)):
        return None
    if name[0][:3].lower() == "pwd" and (found["quoted"] or found["bare"])[0] in "/~.$":
        return None  # a working directory
    if quoted := found["quoted"]:
        message = " " in quoted and (quoted[-1] in " .!?:" or any(name in quoted.lower() for name in NAMES))
        return None if message else found.span("quoted")
    value, start = found["bare"].rstrip(".!?:"), found.start("bare")
    end = start + len(value)
    if len(value) < LEAST_ASSIGNED or "://" in value or value.lower() in ("none", "null", "true", "false", "undefined"):
        return None
    if re.fullmatch(r"[A-Za-z_.$]+", value) and any(name in value.lower() for name in NAMES):
        return None  # another variable
    prose = text[mark] == ":" and (value.isalpha() or value.isdigit()) and text[end:].split("\n", 1)[0].strip(" \t\r.,;")
    return None if prose else (start, end)


def candidates(text: bytes, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, str, str]]:
    """Byte position, value and text before each candidate of a text.

    ``starts`` and ``ends`` are the places of its long words, ``marks`` those of its
    equals signs and colons.
    """
    plain = text.decode("latin-1")
    spans: list[tuple[int, int]] = []
    taken = bytearray(len(text))

    def add(a: int, b: int) -> None:
        if 1 not in taken[a:b]:
            taken[a:b] = b"\1" * (b - a)
            spans.append((a, b))

    if "PRIVATE KEY" in plain:
        for found in _PRIVATE_KEY.finditer(plain):
            add(found.start("key"), found.start("key") + len(found["key"].rstrip()))
    for mark in marks.tolist():
        if place := _assigned_value(plain, mark):
            add(*place)
    words = list(zip(starts.tolist(), ends.tolist()))
    for a, b in words:
        for found in _KNOWN.finditer(plain, a, b):
            add(*found.span())
    for a, b in words:
        for found in _CORE.finditer(plain, a, b):
            if any(c.isdigit() for c in found.group()):
                add(*found.span())
    for a, b in sorted(spans):
        yield a, plain[a:b], plain[max(0, a - _BEFORE) : a]


def grow_tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int = DEPTH) -> tuple:
    """A tree as (feature, cut, lower branch, upper branch), or (share of label 1,) for a leaf."""
    if depth == 0 or len(y) < 4 or y.min() == y.max():
        return (float(y.mean()),)
    best = (np.inf, 0, 0.0)
    for k in rng.choice(x.shape[1], max(1, int(np.sqrt(x.shape[1])) + 1), replace=False):
        order = np.argsort(x[:, k], kind="stable")
        values, ones = x[order, k], np.cumsum(y[order])
        cut = np.flatnonzero(values[1:] > values[:-1]) + 1
        if len(cut):
            left, total = ones[cut - 1], ones[-1]
            p, q = left / cut, (total - left) / (len(y) - cut)
            impurity = cut * p * (1 - p) + (len(y) - cut) * q * (1 - q)
            at = int(np.argmin(impurity))
            best = min(best, (float(impurity[at]), int(k), float(values[cut[at] - 1] + values[cut[at]]) / 2))
    if best[0] == np.inf:
        return (float(y.mean()),)
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(x[low], y[low], rng, depth - 1), grow_tree(x[~low], y[~low], rng, depth - 1)


@dataclass
class Forest:
    trees: list[tuple]

    def probability(self, features: list[float]) -> float:
        total = 0.0
        for tree in self.trees:
            while len(tree) > 1:
                tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
            total += tree[0]
        return total / len(self.trees)


def grown_forest(features: np.ndarray, labels: np.ndarray, seed: int = 1) -> Forest:
    """Trees on random draws of labelled findings; without findings nothing counts as a secret."""
    rng = np.random.default_rng(seed)
    if not len(labels):
        return Forest([(0.0,)])
    draws = [rng.integers(0, len(labels), len(labels)) for _ in range(TREES)]
    return Forest([grow_tree(features[d], labels[d], rng) for d in draws])


def _found(batch: pa.RecordBatch, place: int) -> Iterator[tuple[int, int, str, str]]:
    """Row, byte position, value and text before each candidate of a batch."""
    for block in word_blocks(batch.column(place)):
        long = np.flatnonzero(block.ends - block.starts >= LEAST_LENGTH)
        marks = np.flatnonzero((block.data == ord("=")) | (block.data == ord(":")))
        words_from, marks_from = np.searchsorted(block.starts[long], block.offsets), np.searchsorted(marks, block.offsets)
        for doc in np.flatnonzero((np.diff(words_from) > 0) | (np.diff(marks_from) > 0)).tolist():
            begin, own = block.offsets[doc], long[words_from[doc] : words_from[doc + 1]]
            text = block.data[begin : block.offsets[doc + 1]].tobytes()
            for at, value, before in candidates(text, block.starts[own] - begin, block.ends[own] - begin,
                                                marks[marks_from[doc] : marks_from[doc + 1]] - begin):
                yield block.first + doc, at, value, before


def _examples(n: int = 400) -> list[tuple[str, str, int]]:
    """Random findings in forms that a corpus may lack: assigned values, known kinds of keys, other values."""
    rng = np.random.default_rng(1)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    draw = lambda signs, size: "".join(rng.choice(list(signs), size))
    rows = []
    for k in range(n):
        signs = (digits + "abcdef", upper + lower + digits, lower, upper + lower + digits + "+/-_!@#")[k % 4]
        value, sign = draw(signs, rng.integers(LEAST_ASSIGNED, 48)), ("=", ": ", " = ", ":", ' = "', '": "')[k % 6]
        name = NAMES[k % len(NAMES)]
        rows.append((value, "text " + (name.upper() if k % 3 else name) + sign, 1))
        key = (("AKIA", upper, 16), ("ghp_", upper + lower + digits, 36), ("sk_live_", lower + digits, 24),
               ("AIza", upper + lower + digits, 35), ("xoxb-", digits, 24))[k % 5]
        rows.append((key[0] + draw(key[1], key[2]), ("text ", "id" + sign)[k % 2], 1))
        rows.append((" ".join(draw(lower, size) for size in rng.integers(3, 9, 4)), name + sign.rstrip("\"") + '"', 1))
        rows.append((draw(signs, rng.integers(LEAST_ASSIGNED, 24)), "text https://" + draw(lower, 5) + ":", 1))
        rows.append(("\n".join(draw(upper + lower + digits + "+/", 64) for _ in range(1 + k % 25)), "-----BEGIN PRIVATE KEY-----\n", 1))
        rows += [(draw(signs, rng.integers(LEAST_LENGTH, 48)), before, 0) for before in ("text ", ("id", "file", "sum")[k % 3] + sign)]
    return rows


def assigned_findings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Labelled findings for a corpus without reviewed ones: ``value``, ``before``, ``label``.

    A candidate that is assigned to the name of a credential, is the password of an
    address or the body of a private key, or has the form of a known kind of key counts
    as a secret, all others as false findings. Random examples of
    each form are added, as a corpus may hold only some. About ``sample`` documents are read, chosen by a hash of
    their ids.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(value, before, int(bool(_GIVEN.search(before) or _KNOWN.match(value))))
                    for _, _, value, before in _found(batch, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int32()))],
                names=["value", "before", "label"])

    rows = "value string, before string, label int"
    return some.mapInArrow(run, rows).union(docs.sparkSession.createDataFrame(_examples(), rows))


def learn_secrets(findings: DataFrame, sample: int = SAMPLE) -> Forest:
    """Grow a forest from findings labelled 1 (secret) or 0; at most ``sample``, chosen by a hash of the value."""
    usable = findings.where(F.col("label").isin(0, 1) & F.col("value").isNotNull())
    rows = usable.orderBy(F.xxhash64("value", "before")).limit(sample).collect()
    features = np.array([_features(r["value"], r["before"] or "") for r in rows], float).reshape(len(rows), -1)
    return grown_forest(features, np.array([r["label"] for r in rows], float))


def find_secrets(docs: DataFrame, forest: Forest, sureness: float = 0.5) -> DataFrame:
    """Every secret in every text, as ``doc_id``, ``start_byte``, ``n_bytes``, ``probability``.

    The value itself is not returned. A document may have several rows or none. Null
    and empty texts hold no secrets; ids may repeat or be null; other columns are not
    read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start_byte", pa.int64()), ("n_bytes", pa.int64()),
                        ("probability", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), []
            for row, at, value, before in _found(batch, 1):
                chance = forest.probability(_features(value, before))
                if chance >= sureness:
                    rows.append((ids[row].as_py(), at, len(value), chance))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)],
                                             schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start_byte long, n_bytes long, probability double")


def without_secrets(docs: DataFrame, forest: Forest, sureness: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """All rows with each secret in ``text`` replaced by ``mark``; other columns unchanged."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed: dict[int, list[tuple[int, int]]] = {}
            for row, at, value, before in _found(batch, place):
                if forest.probability(_features(value, before)) >= sureness:
                    changed.setdefault(row, []).append((at, at + len(value)))
            if changed:
                texts = batch.column(place).to_pylist()
                for row, spans in changed.items():
                    text = texts[row].encode()
                    for a, b in reversed(spans):
                        text = text[:a] + mark.encode() + text[b:]
                    texts[row] = text.decode()
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)
