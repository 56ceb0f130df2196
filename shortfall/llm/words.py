"""Words of whole texts as 64-bit keys, computed with numpy on Arrow buffers.

A word is a run of bytes without ASCII white space. Its key comes from
differences of one running polynomial hash over the bytes of many texts, so no
Python string is made for a word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_FOLD = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit keys, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(step: int, n: int) -> np.ndarray:
    table = np.full(n, step, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


@dataclass
class WordBlock:
    """Words of the texts in rows ``first`` to ``last`` (exclusive) of a batch.

    ``bounds[i]`` to ``bounds[i + 1]`` are the words of the i-th of these texts and
    ``offsets`` likewise its bytes; ``starts`` and ``ends`` of words are places in
    ``data``.
    """

    first: int
    last: int
    keys: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    sums: np.ndarray
    back: np.ndarray
    offsets: np.ndarray

    def prefix_keys(self, size: int) -> np.ndarray:
        """Keys of the first ``size`` bytes of each word, of the whole word if it is shorter."""
        return mix((self.sums[np.minimum(self.ends, self.starts + size)] - self.sums[self.starts])
                   * self.back[self.starts])


def byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def separators(letters_only: bool) -> np.ndarray:
    """Which bytes part words: white space, or all ASCII but letters and digits."""
    apart = np.zeros(256, bool)
    apart[[9, 10, 11, 12, 13, 32]] = True
    if letters_only:
        apart[:128] = [not chr(b).isalnum() for b in range(128)]
    return apart


def _lower_accents(data: np.ndarray) -> np.ndarray:
    """Letters from À to Þ as lower case: the second of their two UTF-8 bytes grows by 32."""
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = second[(data[second] <= 0x9E) & (data[second] != 0x97)]
    data = data.copy()
    data[second] += 32
    return data


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column, nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets, data


def word_blocks(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True, letters_only: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Blocks of whole texts of about ``block_bytes``; a longer text is a block by itself.

    ``fold_case`` takes A to Z as lower case, and with ``letters_only`` also À to Þ.
    """
    offsets, data = text_buffers(texts)
    values, apart = byte_values(fold_case), separators(letters_only)
    if letters_only and fold_case:
        data = _lower_accents(data)
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(offsets, offsets[cuts[-1]] + block_bytes, side="right")) - 1))
    longest = int(np.diff(offsets[cuts]).max(initial=0)) + 1
    forth, back = _powers(_STEP, longest), _powers(_STEP_BACK, longest)
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield _block(first, last, offsets[first : last + 1] - offsets[first],
                     data[offsets[first] : offsets[last]], values, apart, forth, back)


def _block(first: int, last: int, offsets: np.ndarray, data: np.ndarray, values: np.ndarray,
           apart: np.ndarray, forth: np.ndarray, back: np.ndarray) -> WordBlock:
    inside = ~apart[data]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edge - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * forth[: len(data)], out=sums[1:])
    keys = mix((sums[ends] - sums[starts]) * back[starts])
    return WordBlock(first, last, keys, np.searchsorted(starts, offsets), starts, ends, data, sums, back,
                     offsets)


def sequence_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` consecutive keys, by the run's first position."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        total = keys[:n].copy()
        for j in range(1, size):
            total *= _FOLD
            total += keys[j : j + n]
        return mix(total)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * _powers(_STEP, len(keys)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_STEP_BACK, n))


def shingle_sets(block: WordBlock, size: int) -> list[np.ndarray]:
    """Sorted distinct ``size``-word shingles of each text of a block.

    A shorter text with words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    runs, sets = sequence_keys(block.keys, size), []
    for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            fresh = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        elif b > a:
            sets.append(mix(sequence_keys(block.keys[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
