"""Aligns the tokens of two tokenizers by the bytes that they cover.

Both tokenizers work word by word: no token reaches over a single space between two
words. So the texts are cut there, and each distinct word of a stretch of text is
encoded and aligned once, in Arrow tables: tokens lie in one flat list with the number
of their word, lengths are summed up within each word, and the ends of both sides are
joined. Counts of token pairs are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.bpe import SPLIT, Vocabulary
from shortfall.llm.staging import rows_in_batch, staged
from shortfall.llm.words import text_buffers

#: Bytes of text that are aligned at a time. Longer texts are cut between words.
STRETCH_BYTES = 1 << 20
#: Texts that a task gets at a time.
BATCH_ROWS = 1000
#: Bytes of distinct words that a tokenizer gets at a time.
RUN_BYTES = 1 << 16
_SPACE = 32


def _solid_edges(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the spaces ``at`` stand between two characters that are surely no white space.

    White space beyond ASCII starts with one of four bytes; all characters that do are
    left out, which only makes some words longer.
    """
    wide = np.zeros(256, bool)
    wide[[0xC2, 0xE1, 0xE2, 0xE3]] = True
    before, after = data[at - 1], data[at + 1]
    ended = (before < 0x80) | ~(wide[data[at - 2]] | wide[data[np.maximum(at - 3, 0)]])
    return (before > _SPACE) & (after > _SPACE) & ended & ~wide[after]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts in ``data`` can be cut: at their starts and at single spaces."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets], edge[-1] = True, True
    at = np.flatnonzero(data == _SPACE)
    at = at[~(edge[at] | edge[at + 1] | edge[at - 1])]
    cut = edge[:-1].copy()
    cut[at[_solid_edges(data, at)]] = True
    return np.flatnonzero(cut)


class Side:
    """One tokenizer: how it encodes a text that starts with a space, and its tokens' bytes."""

    def __init__(self, encode: Callable[[str], Sequence[int]], tokens: list[bytes]):
        self.encode, self.tokens = encode, pa.array(tokens, pa.binary())
        self.lengths = np.array([len(t) for t in tokens])

    def flat(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of each id's word.

        Words are encoded many at a time; one that ends with white space is the last of
        its run. Words whose tokens have other bytes get no ids.
        """
        offsets, data = text_buffers(words)
        blank_end = pc.less(pc.binary_length(pc.utf8_rtrim_whitespace(words)), pc.binary_length(words))
        cut = (np.diff((offsets - offsets[0]) // RUN_BYTES) > 0) | blank_end.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(cut) + 1).tolist(), len(words)]
        runs = [r for a, b in zip(cuts[:-1], cuts[1:]) if a < b for r in self._run(data, offsets, a, b)]
        return tuple(np.concatenate([r[k] for r in runs] or [np.zeros(0, np.int64)]) for k in (0, 1))

    def _run(self, data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> list[tuple[np.ndarray, np.ndarray]]:
        text = data[offsets[first] : offsets[last]]
        ids = np.array(self.encode(text.tobytes().decode()), np.int64)
        ends = np.cumsum(self.lengths[ids])
        if len(ids) and ends[-1] == len(text):
            covered = np.frombuffer(self.tokens.take(pa.array(ids)).buffers()[2], np.uint8)[: len(text)]
            if np.array_equal(covered, text):
                return [(ids, first + np.searchsorted(offsets[first + 1 : last + 1] - offsets[first], ends))]
        if last - first == 1:
            return []
        half = (first + last) // 2
        return [*self._run(data, offsets, first, half), *self._run(data, offsets, half, last)]


def byte_level_tokens(path: str) -> list[bytes]:
    """Tokens of a byte-level tokenizer file by id; special tokens, which stand last, are left out."""
    vocabulary = Vocabulary(path)
    tokens = [token for token, _ in sorted(vocabulary.ids.items(), key=lambda item: item[1])]
    if tokens[256:] != [left + right for left, right in vocabulary.merges]:
        raise ValueError("ids of this vocabulary don't follow the order of its merges")
    return tokens


def byte_level_side(tokens: list[bytes]) -> Side:
    """A byte-level tokenizer that merges by the order of its tokens."""
    import tiktoken

    ranks = {token: k for k, token in enumerate(tokens)}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda text: encoding.encode_to_numpy(text, disallowed_special=()), tokens)


def piece_side(model: bytes) -> Side:
    """A sentence-piece model file with byte fallback, which adds the first space itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("pieces of this model reach over spaces, so texts can't be aligned word by word")
    return Side(lambda text: processor.encode(text[1:]),
                [bytes([int(name[3:5], 16)]) if processor.is_byte(k) else name.replace("▁", " ").encode()
                 for k, name in enumerate(names)])


def _ends(ids: np.ndarray, words: np.ndarray, side: Side) -> np.ndarray:
    """Where each token ends within its word."""
    lengths = side.lengths[ids]
    ends = np.cumsum(lengths)
    first = np.flatnonzero(np.diff(words, prepend=-1))
    return ends - np.repeat((ends - lengths)[first], np.diff(first, append=len(words)))


def ending_pairs(a: Side, b: Side) -> np.ndarray:
    """All pairs of tokens that can end at the same byte, as ascending ``a << 32 | b``.

    One token of such a pair is the end of the other. So there are fewer pairs than the
    tokens of both sides have bytes, about half a million, however large a corpus is.
    """
    sides = [x.tokens.to_pylist() for x in (a, b)]
    known: list[dict[bytes, list[int]]] = [{}, {}]
    for own, tokens in zip(known, sides):
        for k, token in enumerate(tokens):
            own.setdefault(token, []).append(k)
    pairs = [k << 32 | other for k, t in enumerate(sides[0]) for i in range(len(t)) for other in known[1].get(t[i:], ())]
    pairs += [other << 32 | k for k, t in enumerate(sides[1]) for i in range(1, len(t)) for other in known[0].get(t[i:], ())]
    return np.array(sorted(pairs), np.int64)


@dataclass
class AlignedWords:
    """Distinct words: whether both sides cover them, numbers of tokens, links and their groups as text.

    ``links`` has for each word the numbers of the pairs that end together in it.
    """

    covered: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    links: pa.ListArray
    groups: pa.Array


class Aligner:
    """Aligns words with two tokenizers."""

    def __init__(self, a: Side, b: Side, pairs: np.ndarray):
        self.a, self.b, self.pairs = a, b, pairs
        ids_a, ids_b = (np.arange(len(x.tokens)).astype(str).tolist() for x in (a, b))
        #: Each token's number, followed by the sign that comes after it within or at the end of its group.
        self.labels = pa.array([k + s for own, signs in ((ids_a, ",|"), (ids_b, ",;")) for k in own for s in signs])

    def words(self, words: pa.Array) -> AlignedWords:
        n = len(words)
        (a, word_a), (b, word_b) = self.a.flat(words), self.b.flat(words)
        n_a, n_b = np.bincount(word_a, minlength=n), np.bincount(word_b, minlength=n)
        covered = (n_a > 0) & (n_b > 0)
        a, word_a = a[covered[word_a]], word_a[covered[word_a]]
        b, word_b = b[covered[word_b]], word_b[covered[word_b]]
        left = pa.table({"word": word_a, "end": _ends(a, word_a, self.a), "a": a, "at_a": np.arange(len(a))})
        right = pa.table({"word": word_b, "end": _ends(b, word_b, self.b), "b": b, "at_b": np.arange(len(b))})
        links = left.join(right, ["word", "end"], join_type="inner", use_threads=False).sort_by("at_a")
        pair = np.searchsorted(self.pairs, links["a"].to_numpy() << 32 | links["b"].to_numpy()).astype(np.int32)
        bounds = np.searchsorted(links["word"].to_numpy(), np.arange(n + 1)).astype(np.int32)
        return AlignedWords(covered, n_a, n_b, pa.ListArray.from_arrays(bounds, pair), self._groups(a, b, links, np.where(covered, n_a + n_b, 0)))

    def _groups(self, a: np.ndarray, b: np.ndarray, links: pa.Table, sizes: np.ndarray) -> pa.Array:
        """Text ``a1,a2|b1;`` for each group of each word; ``sizes`` are the words' numbers of tokens."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        end_a, end_b = links["at_a"].to_numpy(), links["at_b"].to_numpy()
        last_a[end_a], last_b[end_b] = 1, 1
        before_a = np.concatenate([[0], end_b + 1])[np.cumsum(last_a) - last_a]
        before_b = (end_a + 1)[np.cumsum(last_b) - last_b] if len(links) else np.zeros(0, np.int64)
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before_a] = a * 2 + last_a
        codes[np.arange(len(b)) + before_b] = (b + len(self.a.tokens)) * 2 + last_b
        tokens = self.labels.take(pa.array(codes))
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), tokens), "")


@dataclass
class Stretch:
    """Words of a few whole texts, or of a part of one long text.

    ``places[bounds[i]:bounds[i + 1]]`` are the numbers of the i-th text's words in ``words``.
    """

    first: int
    bounds: np.ndarray
    places: np.ndarray
    words: pa.Array


def _stretches(texts: pa.Array) -> Iterator[_Cut]:
    """The texts, a few at a time or one long text alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    offsets, first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STRETCH_BYTES, side="right")) - 1)
        inner, data = text_buffers(pc.binary_join_element_wise(" ", pc.fill_null(texts.slice(first, last - first), ""), ""))
        yield _Cut(first, data[inner[0] : inner[-1]], inner - inner[0], sizes[first:last] == 0)
        first = last


class _Cut:
    """Stretches of some texts, made one by one each time they are gone through."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, empty: np.ndarray):
        self.first, self.data, self.offsets, self.empty = first, data, offsets, empty
        self.last = first + len(offsets) - 1

    def in_parts(self) -> bool:
        return len(self.offsets) == 2 and len(self.data) > STRETCH_BYTES

    def __iter__(self) -> Iterator[Stretch]:
        if not self.in_parts():
            yield self._stretch(self.data, self.offsets)
            return
        start = 0
        while start < len(self.data):
            part = self.data[start : start + STRETCH_BYTES + 4]
            if start + STRETCH_BYTES < len(self.data):
                cuts = word_starts(part, np.array([0]))
                cut = int(cuts[-1])
                while cut == 0 and start + len(part) < len(self.data):  # one word fills the whole stretch
                    part = self.data[start : start + 2 * len(part)]
                    cut = int(word_starts(part, np.array([0]))[-1])
                part = part[:cut] if cut else part
            yield self._stretch(part, np.array([0, len(part)]))
            start += len(part)

    def _stretch(self, data: np.ndarray, offsets: np.ndarray) -> Stretch:
        starts = word_starts(data, offsets[:-1])
        ends = pa.array(np.append(starts, len(data)).astype(np.int32))
        words = pa.StringArray.from_buffers(len(starts), ends.buffers()[1], pa.py_buffer(data)).dictionary_encode()
        return Stretch(self.first, np.searchsorted(starts, offsets), words.indices.to_numpy(), words.dictionary)


def _aligned(tokens: list[bytes], model: bytes, pairs: np.ndarray, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_side(tokens), piece_side(model), pairs)
        for batch in batches:
            for cut in _stretches(batch.column(1)):
                rows = cut.last - cut.first
                n_a, n_b, missed = np.zeros((3, rows), np.int64)
                links, states, texts = [], [sha256() for _ in range(rows)], [[] for _ in range(rows)]
                for stretch in cut:
                    words, places, bounds = aligner.words(stretch.words), stretch.places, stretch.bounds
                    for total, values in ((n_a, words.n_a), (n_b, words.n_b), (missed, ~words.covered)):
                        total += np.diff(np.concatenate([[0], np.cumsum(values[places], dtype=np.int64)])[bounds])
                    taken = words.links.take(pa.array(places))
                    links.append(pa.ListArray.from_arrays(taken.offsets.take(pa.array(bounds)), taken.values))
                    offsets, data = text_buffers(words.groups.take(pa.array(places)))
                    data = memoryview(data)
                    for k, (x, y) in enumerate(zip(offsets[bounds[:-1]].tolist(), offsets[bounds[1:]].tolist())):
                        if x == y:
                            continue
                        if not digests:
                            texts[k].append(bytes(data[x : y - 1]))
                            continue
                        if len(links) > 1:
                            states[k].update(b";")
                        states[k].update(data[x : y - 1])  # without the last sign
                fine = (missed == 0) & ~cut.empty
                groups = [(s.hexdigest() if digests else b";".join(t).decode()) if x else ""
                          for x, s, t in zip(fine.tolist(), states, texts)]
                own = links[0] if len(links) == 1 else pa.ListArray.from_arrays(
                    [0, sum(len(x.values) for x in links)], pa.concat_arrays([x.values for x in links]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(cut.first, rows), pa.array(n_a * fine), pa.array(n_b * fine),
                     pc.if_else(pa.array(fine), own, pa.scalar([], own.type)), pa.array(groups, pa.string())],
                    names=["doc_id", "n_a", "n_b", "links", "groups"])

            pa.default_memory_pool().release_unused()

    return run


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for batch in batches for k in range(0, batch.num_rows, rows))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in the task's texts."""
    found = pa.table({"pair": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
    for batch in _few_rows(batches):
        links = pa.table({"pair": pc.list_flatten(batch.column(0))}).group_by("pair", use_threads=False)
        both = pa.concat_tables([found, links.aggregate([([], "count_all")]).select(["pair", "count_all"]).rename_columns(["pair", "n"])])
        found = both.group_by("pair", use_threads=False).aggregate([("n", "sum")]).select(["pair", "n_sum"]).rename_columns(["pair", "n"])
    yield from found.combine_chunks().to_batches()


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, digests: bool = False) -> DataFrame:
    """Align the tokens of every text under a byte-level (A) and a sentence-piece tokenizer (B).

    Both encode the text with a space before it. Where tokens of both end at the same
    byte, they are linked, and a group of tokens ends. Returns ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its B token in the corpus, ties included), ``count_sum`` (of the
    links' pairs) and ``groups``: ``a1,a2|b1;a3|b2,b3`` in decimal ids, or its SHA-256
    digest. Null and empty texts, and those that a tokenizer changes, have no tokens:
    zeros and an empty ``groups``. Ids may repeat or be null; other columns are not read.
    """
    tokens = byte_level_tokens(byte_level_path)
    with open(piece_path, "rb") as file:
        model = file.read()
    pairs = ending_pairs(byte_level_side(tokens), piece_side(model))
    with rows_in_batch(docs.sparkSession, BATCH_ROWS):
        aligned = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _aligned(tokens, model, pairs, digests),
            "doc_id long, n_a long, n_b long, links array<int>, groups string"), "aligned")
    # At most one row for each of the pairs that the vocabularies allow.
    found = aligned.select("links").mapInArrow(_counted, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    b = pairs & 0xFFFFFFFF
    most = np.zeros(b.max() + 1, np.int64)
    np.maximum.at(most, b, counts)
    best = counts == most[b]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            links = batch.column(3)
            bounds = links.offsets.to_numpy()
            pair = links.values.to_numpy()[bounds[0] : bounds[-1]]
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[pair], dtype=np.int64)])[bounds - bounds[0]]) for x in (best, counts)]
            n = pa.array(np.diff(bounds).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n, n, *map(pa.array, sums), batch.column(4)], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return aligned.mapInArrow(rated, ", ".join(f"{c} long" for c in names[:-1]) + ", groups string")
