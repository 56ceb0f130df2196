"""Passages repeated across a corpus, by comparing blocks of text around chosen anchors.

The anchor of a window is the short run of words in it with the lowest key, so equal
windows have equal anchors. Where the whole block around an anchor occurs again, all
its windows are repeated; where only the anchor does, every window is looked up by
itself. Together these are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.staging import staged
from shortfall.llm.words import WordBlock, sequence_keys, word_blocks

#: Words of an anchor. Each window is served by the anchor in it with the lowest key.
ANCHOR = 8


def _slide(values: np.ndarray, size: int, lowest: np.ufunc) -> np.ndarray:
    """The lowest (or highest) of each ``size`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= size:
        values = lowest(values[:-span], values[span:])
        span *= 2
    return lowest(values[: len(values) - (size - span)], values[size - span :]) if span < size else values


def _anchors(keys: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all anchors, the serving key of each window, and the places of serving anchors."""
    anchors = sequence_keys(keys, ANCHOR)
    span = window - ANCHOR + 1
    serving = _slide(anchors, span, np.minimum)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), serving, np.zeros(span - 1, np.uint64)])
    return anchors, serving, np.flatnonzero(_slide(padded, span, np.maximum) == anchors)


def _documents(block: WordBlock, window: int) -> Iterator[tuple[int, np.ndarray]]:
    for doc, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
        if b - a >= window:
            yield doc, block.keys[a:b]


def _block_edges(places: np.ndarray, words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the text that all windows around an anchor cover."""
    return np.maximum(places + ANCHOR - window, 0), np.minimum(places + window, words)


def _indexed(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("anchor", pa.int64()), ("around", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), fold_case=False):
                ids = batch.column(0).slice(block.first, block.last - block.first).to_numpy()
                rows: list[list[np.ndarray]] = [[], [], [], []]
                for doc, keys in _documents(block, window):
                    anchors, _, places = _anchors(keys, window)
                    if len(keys) < 2 * window:  # equal anchors may then stand for the same block of text
                        edges = _block_edges(places, len(keys), window)
                        ends = np.stack([anchors[places], *(x.astype(np.uint64) for x in edges)], 1)
                        places = places[np.sort(np.unique(ends, axis=0, return_index=True)[1])]
                    first, last = _block_edges(places, len(keys), window)
                    whole = sequence_keys(keys, min(window, len(keys)))
                    around = whole[first] * np.uint64(3) + whole[last - window] * np.uint64(5) + (
                        last - first).astype(np.uint64)
                    for column, values in zip(rows, (np.full(len(places), ids[doc]), places.astype(np.int32),
                                                     anchors[places].view(np.int64), around.view(np.int64))):
                        column.append(values)
                if rows[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in rows], schema=schema)

    return run


def _windows(window: int):
    """Keys of the windows that the given anchors serve."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("window", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            for block in word_blocks(batch.column(1), fold_case=False):
                ids = batch.column(0).slice(block.first, block.last - block.first).to_numpy()
                for doc, keys in _documents(block, window):
                    anchors, serving, _ = _anchors(keys, window)
                    places = wanted[block.first + doc].values.to_numpy()
                    start = np.flatnonzero(np.isin(serving, anchors[places]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), ids[doc])), pa.array(start.astype(np.int32)),
                         pa.array(sequence_keys(keys, window)[start].view(np.int64))], schema=schema)

    return run


def repeated_factors(docs: DataFrame, window: int = 35) -> DataFrame:
    """Blocks of words that occur more than once, as ``doc_id``, ``first`` and ``last`` (exclusive).

    Blocks may overlap and each has ``window`` words or more; together they cover
    exactly the words of every window of that length whose words also start anywhere
    else, in the same document or another. Reads ``doc_id`` (distinct, not null) and
    ``text`` (null: no words). ``window`` must exceed the anchor's eight words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = staged(docs.mapInArrow(_indexed(window), "doc_id long, place int, anchor long, around long"), "anchors")
    blocks = anchors.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("holder"))
    repeated = blocks.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    reference = staged(blocks.join(repeated, "anchor").select("anchor", "around", "n", "kinds", "holder"), "reference")
    whole = (anchors.join(reference.where("n > 1").select("anchor", "around"), ["anchor", "around"])
             .select("doc_id", "place"))
    ends = reference.where("kinds > 1").groupBy("holder.doc_id").agg(F.collect_set("holder.place").alias("places"))
    windows = staged(docs.join(ends, "doc_id").mapInArrow(_windows(window), "doc_id long, start int, window long"),
                     "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    parts = windows.join(again, "window").select("doc_id", F.col("start").alias("first"),
                                                 (F.col("start") + window).alias("last"))
    blocks = whole.select("doc_id", F.greatest(F.col("place") + ANCHOR - window, F.lit(0)).alias("first"),
                          (F.col("place") + window).alias("last"))
    return blocks.union(parts)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every repeated passage from every document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space. Words are runs without ASCII white space, compared
    unchanged. A null or blank text has no words; texts shorter than the window keep
    all of theirs. Other columns are not read.
    """
    factors = repeated_factors(docs, window).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "last")).alias("factors"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, counts, removed, kept = batch.slice(at, 256), [], [], []
                for text, found in zip(part.column(1), part.column(2)):
                    words = (text.as_py() or "").encode().split()
                    counts.append(len(words))
                    if found.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        first, last = (found.values.field(k).to_numpy() for k in (0, 1))
                        np.add.at(change, first, 1)
                        np.add.at(change, np.minimum(last, len(words)), -1)
                        stay = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
                        words = [words[k] for k in stay]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()),
                                                  pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                                 schema=schema)

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(factors, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept binary").withColumn(
        "kept", F.col("kept").cast("string"))
