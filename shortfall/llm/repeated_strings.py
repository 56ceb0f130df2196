"""Byte strings repeated across a corpus, by ranking positions with growing strings.

As in prefix doubling, positions are compared by a short string first and then by
longer ones, and a position leaves as soon as its string is unique or long enough.
Not every position takes part: of each window of text, the short string with the
lowest key stands for it (its anchor), so equal windows have equal anchors.

1. Anchors are compared, and so is the whole block of text that each one stands for.
   A unique anchor ends the search there, and a repeated block is all repeated.
2. In the other blocks, cells of eight consecutive windows are compared by the text
   that the eight have in common, then with the bytes on both sides.
3. Only windows of cells that are still undecided are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.staging import staged
from shortfall.llm.words import mix, text_buffers

#: Bytes of an anchor.
ANCHOR = 100
#: Windows that are compared together before they are compared alone.
CELL = 8
#: Bytes of text that are searched at a time; places in it fit into the low bits of a key.
STRETCH_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_PLACE = np.uint64((STRETCH_BYTES << 1) - 1)


class StringKeys:
    """64-bit keys of any strings within some bytes, from differences of one running hash."""

    def __init__(self, data: np.ndarray):
        forth, self.back = (np.full(len(data) + 1, step, np.uint64) for step in (_STEP, pow(_STEP, -1, 1 << 64)))
        forth[0] = self.back[0] = 1
        np.multiply.accumulate(forth, out=forth)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forth[:-1], out=self.sums[1:])

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.back[first])


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest of each ``size`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if span < size else values


def _stretches(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """First text, first byte and last byte of parts to search: whole texts, or a part of a longer one.

    Parts of a long text overlap, so that each of its windows lies in one.
    """
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + STRETCH_BYTES, side="right")) - 1
        if last > first:
            yield first, int(offsets[first]), int(offsets[last])
        else:
            last = first + 1
            for start in range(int(offsets[first]), int(offsets[last]) - window + 1, STRETCH_BYTES - window + 1):
                yield first, start, min(start + STRETCH_BYTES, int(offsets[last]))
        first = last


def anchored_blocks(data: np.ndarray, offsets: np.ndarray, window: int) -> list[np.ndarray]:
    """For texts in ``data``: the text, place, first and last window start, anchor key and block key of each block."""
    if len(data) < window:
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
    keys = StringKeys(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = keys(at, at + ANCHOR)
    # Of equal anchors in a window, the first one counts.
    place = (_lowest((anchors & ~_PLACE) | at.astype(np.uint64), window - ANCHOR + 1) & _PLACE).astype(np.int64)
    inside = np.zeros(len(place) + 1, bool)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside[:-1] = text[: len(place)] == text[window - 1 :]
    change = place[1:] != place[:-1]
    first = np.flatnonzero(inside[:-1] & np.concatenate([[True], change | ~inside[:-2]]))
    last = np.flatnonzero(inside[:-1] & np.concatenate([change | ~inside[1:-1], [True]]))
    return [text[first], place[first], first, last, anchors[place[first]], keys(first, last + window)]


def _blocks(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("first", pa.int32()), ("last", pa.int32()),
                        ("anchor", pa.int64()), ("block", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            offsets, data = text_buffers(batch.column(1))
            for doc, start, end in _stretches(offsets, window):
                inner = np.clip(offsets[doc : int(np.searchsorted(offsets, end)) + 1], start, end) - start
                text, place, first, last, anchor, block = anchored_blocks(data[start:end], inner, window)
                before = start - offsets[doc + text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc + text]), *(pa.array((x + before).astype(np.int32)) for x in (place, first, last)),
                     pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64))], schema=schema)

    return run


def _packed(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Seven bytes from each place on as one number, and above them how many lie outside of the text."""
    at = first[:, None] + np.arange(CELL - 1)
    outside = (at < 0) | (at >= len(data))
    values = np.where(outside, 0, data[np.clip(at, 0, len(data) - 1)]).astype(np.int64)
    shifts = 8 * np.arange(CELL - 2, -1, -1)
    return (values << shifts).sum(1) | outside.sum(1) << 56


def _cells(window: int):
    """Cells of windows around the given anchors, aligned with the anchor."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("core", pa.int64()), ("before", pa.int64()),
                        ("after", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            offsets, data = text_buffers(batch.column(1))
            for k, blocks in enumerate(batch.column(2)):
                text = data[offsets[k] : offsets[k + 1]]
                place, first, last = (blocks.values.field(c).to_numpy().astype(np.int64) for c in range(3))
                low, high = (place - last) // CELL, (place - first) // CELL
                n = high - low + 1
                cell = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = np.unique(np.repeat(place, n) - cell * CELL - CELL + 1)
                start = start[(start > -CELL) & (start + window <= len(text))]
                for a in range(0, len(start), STRETCH_BYTES // CELL):  # parts of a long text
                    own = start[a : a + STRETCH_BYTES // CELL]
                    gaps = np.flatnonzero(np.diff(own) > STRETCH_BYTES) + 1
                    for part in np.split(own, gaps):
                        base = max(int(part[0]), 0)
                        keys = StringKeys(text[base : part[-1] + window])
                        core = keys(part + CELL - 1 - base, part + window - base)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(part), ids[k])), pa.array(part.astype(np.int32)), pa.array(core.view(np.int64)),
                             pa.array(_packed(text, part)), pa.array(_packed(text, part + window))], schema=schema)

    return run


def repeated_strings(docs: DataFrame, window: int = 400) -> DataFrame:
    """Byte ranges that occur more than once, as ``doc_id``, ``first`` and ``last`` (exclusive).

    Ranges may overlap and each has ``window`` bytes or more; together they cover
    exactly the bytes of every string of that length that also starts anywhere else,
    in the same text or another. Reads ``doc_id`` (distinct, not null) and ``text``
    (null: empty). ``window`` must exceed the anchor's 100 bytes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = staged(docs.mapInArrow(
        _blocks(window), "doc_id long, place int, first int, last int, anchor long, block long"), "blocks")
    kinds = blocks.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "first", "last")).alias("holder"))
    anchors = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    kinds = staged(kinds.join(anchors, "anchor").select("anchor", "block", "n", "kinds", "holder"), "kinds")
    whole = blocks.join(kinds.where("n > 1").select("anchor", "block"), ["anchor", "block"]).select(
        "doc_id", "first", (F.col("last") + window).alias("last"))

    mixed = kinds.where("kinds > 1").groupBy("holder.doc_id").agg(
        F.collect_list(F.struct("holder.place", "holder.first", "holder.last")).alias("blocks"))
    cells = staged(docs.join(mixed, "doc_id").mapInArrow(
        _cells(window), "doc_id long, start int, core long, before long, after long"), "cells")
    sides = ["core", "before", "after"]
    kinds = cells.groupBy(*sides).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("holder"))
    cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    kinds = staged(kinds.join(cores, "core").select(*sides, "n", "kinds", "holder"), "cell-kinds")
    missing = [F.shiftright(c, 56).cast("int") for c in ("before", "after")]
    whole_cells = cells.join(kinds.where("n > 1").select(*sides), sides).select(
        "doc_id", (F.col("start") + missing[0]).alias("first"), (F.col("start") + CELL - 1 - missing[1] + window).alias("last"))

    # A window of a cell is what all its windows share, some bytes before it and the rest after it.
    windows = kinds.where("kinds > 1").select(
        "holder", "n", *sides, F.explode(F.sequence(missing[0], CELL - 1 - missing[1])).alias("k")).select(
        F.col("holder.doc_id"), (F.col("holder.start") + F.col("k")).alias("first"), "n", "core", "k",
        F.expr(f"before & (shiftleft(1L, 8 * ({CELL - 1} - k)) - 1)").alias("left"),
        F.expr(f"shiftright(after & {(1 << 56) - 1}L, 8 * ({CELL - 1} - k))").alias("right"))
    text = ["core", "k", "left", "right"]
    again = windows.groupBy(*text).agg(F.count("*").alias("times")).where("times > 1")
    single = windows.where("n = 1").join(again, text).select("doc_id", "first", (F.col("first") + window).alias("last"))
    return whole.union(whole_cells).union(single)


def without_repeated_strings(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove every repeated string from every text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept``, the bytes left, which may cut a character. A null text counts as
    empty; texts shorter than the window stay whole. Other columns are not read.
    """
    found = repeated_strings(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column(1))
            numbers, kept = np.zeros((batch.num_rows, 3), np.int64), []
            for k, ranges in enumerate(batch.column(2)):
                text = data[offsets[k] : offsets[k + 1]]
                numbers[k, 0] = len(text)
                if not ranges.is_valid:
                    kept.append(text.tobytes())
                    continue
                first, last = (ranges.values.field(c).to_numpy() for c in range(2))
                order = np.argsort(first)
                first, reach = first[order], np.maximum.accumulate(last[order])
                apart = np.flatnonzero(first[1:] > reach[:-1])
                starts, ends = first[np.append(0, apart + 1)].tolist(), reach[np.append(apart, len(reach) - 1)].tolist()
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip([0, *ends], [*starts, len(text)])))
                numbers[k, 1:] = len(text) - len(kept[-1]), len(starts)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T.copy()), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
