"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merges are applied to a short buffer of bytes. How far the text to the right can
still change a token is bounded by the merge list (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so tokens further left are final and
leave the buffer: memory does not grow with the text.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, numbers and signs take one space before them; the usual byte-level split.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Memory for the tokens of pieces of text that a task has met, and for those of words.
REMEMBERED_BYTES = 100_000_000
#: The same where a task also holds the ids of whole texts.
REMEMBERED_BESIDE_IDS = 50_000_000
_STRETCH = 2048
_GROUP_BYTES = 1 << 20
_NO_MERGE = 1 << 40


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right of a token after which it can't change any more.

    Text to come changes a merge only through its right part. That in turn frees
    or takes the left part, or makes a longer token, for merges of lower rank whose
    right part it is. The longest such chain of left parts is the bound.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in reversed(merges):
        own = len(left) + max(reach.get(left, 0), reach.get(left + right, 0))
        reach[right] = max(reach.get(right, 0), own)
        longest = max(longest, own)
    return longest + max((len(a + b) for a, b in merges), default=0)


class Vocabulary:
    """Merges, tokens and special tokens of a byte-level tokenizer file."""

    def __init__(self, path: str, merges: int | None = None):
        """``merges``: how many of the file's merges to use, from the first; all by default."""
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        to_byte = printable_bytes()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        self.special = {x["content"]: x["id"] for x in given["added_tokens"]}
        self.ids = {as_bytes(t): k for t, k in given["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in given["model"]["merges"]]
        self.merges = [(as_bytes(a), as_bytes(b)) for a, b in pairs[:merges]]
        self.lookahead = sufficient_lookahead(self.merges)


class Transducer:
    """Encodes and decodes texts with one vocabulary, in bounded memory."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = REMEMBERED_BYTES):
        self.remembered = remembered
        ids = vocabulary.ids
        self.lookahead = vocabulary.lookahead
        self.special = vocabulary.special
        self.first_ids = np.array([ids[bytes([b])] for b in range(256)])
        self.bytes = {k: t for t, k in ids.items()} | {k: t.encode() for t, k in self.special.items()}
        self.digits = {k: str(k) for k in self.bytes}
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in vocabulary.merges])
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.made = np.array([ids[a + b] for a, b in vocabulary.merges])
        self.split = regex.compile(SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                   ) if self.special else None
        self.spaced = regex.compile(r" (?=\s|$)")
        self.gaps = regex.compile(r"(?= \S)")
        self.words: dict[str, tuple[str, bytes]] = {}
        self.known: dict[str, tuple[str, bytes]] = {}
        self.held = {"words": 0, "known": 0}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        asked = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, asked), len(self.pairs) - 1)
        return np.where(self.pairs[place] == asked, self.rank_of[place], _NO_MERGE)

    def merged(self, buffers: list[bytes]) -> list[list[int]]:
        """Token ids of each buffer. All buffers take their next merge in the same pass."""
        ids = self.first_ids[np.frombuffer(b"".join(buffers), np.uint8)]
        owner = np.repeat(np.arange(len(buffers)), [len(x) for x in buffers])
        ranks = np.full(len(ids), _NO_MERGE)
        ranks[:-1] = np.where(owner[1:] == owner[:-1], self._ranks(ids[:-1], ids[1:]), _NO_MERGE)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(ids))
            next_rank = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            going = next_rank < _NO_MERGE
            done.append((owner[~going], ids[~going]))
            ids, owner, ranks, next_rank = ids[going], owner[going], ranks[going], next_rank[going]
            at = np.flatnonzero(ranks == next_rank)
            if not len(at):
                continue
            run = np.diff(at, prepend=-2) != 1  # in a run such as "aaa", the left pair goes first
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            ids[at] = self.made[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            at = at - np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(near + 1, len(ids) - 1)
            joined = (owner[near] == owner[after]) & (near != after)
            ranks[near] = np.where(joined, self._ranks(ids[near], ids[after]), _NO_MERGE)
        owner = np.concatenate([d[0] for d in done]) if done else np.zeros(0, int)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([d[1] for d in done])[order].tolist() if done else []
        ends = np.cumsum(np.bincount(owner, minlength=len(buffers))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def tokens(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one long word that arrives in chunks, each as soon as it is final."""
        held = b""
        for chunk in chunks:
            held += chunk
            while len(held) > self.lookahead + _STRETCH:
                taken = 0
                for k in self.merged([held[: self.lookahead + _STRETCH]])[0]:
                    if taken and taken + len(self.bytes[k]) > _STRETCH:
                        break
                    taken += len(self.bytes[k])
                    yield k
                held = held[taken:]
        if held:
            yield from self.merged([held])[0]

    def _entry(self, ids: list[int]) -> tuple[str, bytes]:
        """Ids as decimal numbers joined by commas, and the bytes they stand for."""
        return ",".join([self.digits[k] for k in ids]), b"".join([self.bytes[k] for k in ids])

    def _words(self, piece: str) -> list[str]:
        """Words of a piece; the pattern is only needed for other than letters and one sign."""
        if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            return [piece]
        if piece[-1] in ",." and piece[1:-1].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            return [piece[:-1], piece[-1]]
        return self.split.findall(piece)

    @staticmethod
    def _memory(texts: Collection[str]) -> int:
        """About how much memory texts take with their ids and bytes."""
        return 230 * len(texts) + 5 * sum(map(len, texts))

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not known yet; memory is emptied when it is full."""
        words = self.words
        self.held["known"] += self._memory(pieces)
        split = {p: self._words(p) for p in pieces if p not in self.special}
        fresh = list({w for own in split.values() for w in own if w not in words})
        self.held["words"] += self._memory(fresh)
        data = [w.encode() for w in fresh]
        short = [k for k, x in enumerate(data) if len(x) <= self.lookahead + _STRETCH]
        for k, ids in zip(short, self.merged([data[k] for k in short])):
            words[fresh[k]] = self._entry(ids)
        for word, own in zip(fresh, data):
            if word not in words:
                words[word] = self._entry(list(self.tokens(own[k : k + 4096] for k in range(0, len(own), 4096))))
        for piece, own in split.items():
            found = [words[w] for w in own]
            self.known[piece] = found[0] if len(found) == 1 else (
                ",".join([x[0] for x in found]), b"".join([x[1] for x in found]))
        for piece in pieces & self.special.keys():
            self.known[piece] = self._entry([self.special[piece]])

    def _pieces(self, text: str) -> list[str]:
        """Parts of a text that split into words by themselves: each begins at a lone space."""
        out = []
        for part in self.marks.split(text) if self.marks and self.marks.search(text) else [text]:
            if part in self.special:
                out.append(part)
            elif part and self.spaced.search(part):
                out += filter(None, self.gaps.split(part))
            elif part:
                first, *others = part.split(" ")
                out += [first] if first else []
                out += [" " + x for x in others]
        return out

    def encoded(self, texts: list[str]) -> Iterator[list[tuple[str, bytes]]]:
        """Parts of each text, encoded."""
        split = [self._pieces(text) for text in texts]
        for name, held in self.held.items():
            if held > self.remembered:
                getattr(self, name).clear()
                self.held[name] = 0
        known = self.known
        self._learn({p for pieces in split for p in pieces if p not in known})
        for pieces in split:
            yield [known[p] for p in pieces]

    def decoded(self, parts: Iterable[bytes]) -> Iterator[str]:
        """Text as the bytes of ids arrive; those of an unfinished character wait for the next."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in parts:
            yield state.decode(part)
        yield state.decode(b"", final=True)


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts as strings, about one million bytes at a time, with their first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + _GROUP_BYTES, side="right")))
        yield first, [x or "" for x in texts.slice(first, last - first).to_pylist()]
        first = last


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (array of int) and ``decoded``
    (whether decoding the ids gives the text back). A null text counts as empty and
    has no ids; other columns are not read; ids of documents may repeat or be null.
    Special tokens in a text become their own ids.
    """
    vocabulary = Vocabulary(tokenizer_path)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32())),
                        ("decoded", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(vocabulary, REMEMBERED_BESIDE_IDS)
        for batch in batches:
            for first, texts in _groups(batch.column(1)):
                ids, back = [], []
                for text, parts in zip(texts, transducer.encoded(texts)):
                    ids.append(np.fromstring(",".join([p[0] for p in parts]), np.int32, sep=","))
                    back.append("".join(transducer.decoded([b"".join([p[1] for p in parts])])) == text)
                counts = np.array([len(x) for x in ids])
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32())), pa.array(back)],
                    schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>, decoded boolean")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Number of tokens of every text, with SHA-256 digests of its ids and of the decoded text.

    The ids are digested as decimal numbers joined by commas. Nulls, repeated ids and
    other columns are treated as in ``encode_texts``.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(vocabulary)
        for batch in batches:
            for first, texts in _groups(batch.column(1)):
                counts, ids, back = [], [], []
                for parts in transducer.encoded(texts):
                    own = ",".join([p[0] for p in parts])
                    counts.append(own.count(",") + 1 if own else 0)
                    ids.append(sha256(own.encode()).hexdigest())
                    text = "".join(transducer.decoded([b"".join([p[1] for p in parts])]))
                    back.append(sha256(text.encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(back, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
