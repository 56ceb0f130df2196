"""Benchmark items inside documents, by size-partitioned MinHash containment.

Following Zhu et al., "LSH Ensemble" (2016), items are partitioned by size, so
that containment in a stretch of text of known length gives a lower bound on
Jaccard similarity. Documents are searched in overlapping stretches as long as
the items of each size class, so a short item is as easy to find in a long text
as in a short one. Items with fewer words than a shingle are looked up at every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.llm.staging import staged
from shortfall.llm.words import BLOCK_BYTES, WordBlock, mix, sequence_keys, shingle_sets, word_blocks

#: Minima for each stretch. An item with 80 % of its shingles in one stretch has
#: a similarity of at least 0.19 with it, so it is missed once in 30,000 times.
MINIMA = 48
#: Bits of the filters that keep most documents out of the joins. They hold
#: benchmark keys alone; when a large benchmark fills them, only speed suffers.
FILTER_BITS = 22
_SALTS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64))
_FACTORS = mix(_SALTS) | np.uint64(1)


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (keys & low).astype(np.int64), ((keys >> np.uint64(32)) & low).astype(np.int64)


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    one, two = _slots(keys)
    found = bits[one]
    found[found] = bits[two[found]]
    return found


def _minima(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.stack([np.minimum.reduceat((keys ^ salt) * factor, starts) for salt, factor in zip(_SALTS, _FACTORS)])


def _marks(minima: np.ndarray, level: int) -> np.ndarray:
    return mix(minima ^ (_SALTS * np.uint64(2 * level + 1))[:, None])


def _size_class(n: int) -> int:
    return int(n - 1).bit_length()


def _item_rows(shingle_words: int):
    schema = pa.schema([("item", pa.int64()), ("level", pa.int32()), ("short", pa.int32()), ("shingles", pa.list_(pa.int64())),
                        ("marks", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), letters_only=True):
                ids, rows = batch.column(0).slice(block.first, block.last - block.first).to_pylist(), []
                for item, own, words in zip(ids, shingle_sets(block, shingle_words), np.diff(block.bounds).tolist()):
                    if len(own):
                        level = _size_class(len(own))
                        marks = _marks(_minima(own, np.zeros(1, np.int64)), level)[:, 0]
                        rows.append({"item": item, "level": level, "short": words if words < shingle_words else 0,
                                     "shingles": own.view(np.int64),
                                     "marks": marks.view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _filter(keys: DataFrame) -> np.ndarray:
    """A fixed-size filter of a column of keys; at most all its slots reach the driver."""
    low = (1 << FILTER_BITS) - 1
    slots = keys.select(F.explode(F.array(F.col("key").bitwiseAND(low), F.shiftright("key", 32).bitwiseAND(low))))
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[slots.distinct().toArrow().column(0).to_numpy()] = True
    return bits


def _stretches(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of ``size`` in groups of the given lengths, and the runs of each group."""
    runs = -(-counts // size)
    begin = np.cumsum(counts) - counts
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(begin, runs) + within * size, runs


def _short_items(block: WordBlock, sizes: list[int], shingles_held: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Texts and keys of the sequences of the given numbers of words that may be whole items."""
    owner = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    for size in sizes:
        runs = sequence_keys(block.keys, size)
        at = np.flatnonzero(owner[: len(runs)] == owner[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
        keys = mix(runs[at] + np.uint64(size))
        held = _held(shingles_held, keys)
        at, keys = owner[at[held]], keys[held]
        cuts = np.flatnonzero(np.diff(at, prepend=-1, append=-1)).tolist() if len(at) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(at[a]), np.unique(keys[a:b])


def _search(shingle_words: int, levels: list[int], short: list[int], marks_held: np.ndarray, shingles_held: np.ndarray):
    schema = pa.schema([("doc", pa.int64()), ("shingles", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))])
    block_bytes = BLOCK_BYTES >> max(0, 3 - levels[0]) if levels else BLOCK_BYTES  # short stretches have more minima

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), letters_only=True, block_bytes=block_bytes):
                ids = batch.column(0).slice(block.first, block.last - block.first)
                words = np.diff(block.bounds)
                runs = sequence_keys(block.keys, shingle_words)
                inside = np.flatnonzero(words >= shingle_words)
                counts = words[inside] - shingle_words + 1
                starts, _ = _stretches(counts, 1)
                keys = runs[starts + np.repeat(block.bounds[inside] - (np.cumsum(counts) - counts), counts)]
                found: dict[int, list[np.ndarray]] = {}
                if levels and len(keys):
                    starts, groups = _stretches(counts, 1 << levels[0])
                    minima = _minima(keys, starts)
                for level in range(levels[0], levels[-1] + 1) if levels and len(keys) else ():
                    if level > levels[0]:
                        starts, groups = _stretches(groups, 2)
                        minima = np.minimum.reduceat(minima, starts, axis=1)
                    if level in levels:
                        owner = np.repeat(np.arange(len(groups)), groups)
                        pair = minima.copy()
                        beside = owner[1:] == owner[:-1]
                        pair[:, :-1][:, beside] = np.minimum(minima[:, :-1], minima[:, 1:])[:, beside]
                        marks = _marks(pair, level)
                        for k in range(MINIMA):
                            at = np.flatnonzero(_held(marks_held, marks[k]))
                            for d, mark in zip(owner[at].tolist(), marks[k][at]):
                                found.setdefault(d, []).append(mark)
                ends, rows = np.cumsum(counts), []
                for d, marks in found.items():
                    own = keys[ends[d] - counts[d] : ends[d]]
                    own = np.unique(own[_held(shingles_held, own)])
                    rows.append({"doc": ids[int(inside[d])].as_py(), "shingles": own.view(np.int64),
                                 "marks": np.unique(np.array(marks, np.uint64)).view(np.int64)})
                for d, own in _short_items(block, short, shingles_held):
                    marks = _marks(_minima(own, np.arange(len(own))), 0)[0]
                    rows.append({"doc": ids[d].as_py(), "shingles": own.view(np.int64), "marks": marks.view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold ``percent`` or more of a benchmark item's shingles.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read. Returns ``doc_id``, ``item_id``,
    ``n_shared`` and ``n_item`` (shingles found, shingles of the item) and
    ``containment``, one row per pair. Words are runs of letters and digits, A to
    Z as lower case, so punctuation and decoration do not hide a passage. Null and
    blank texts hold nothing and are held by nothing. An item with fewer words
    than a shingle is found wherever all its words follow each other. An item given twice
    under one id counts once. Empty tables give an empty result.

    An item counts as found when its shingles lie close together (within twice
    the length of its size class); the containment is then counted exactly over
    the whole document.
    """
    items = staged(benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInArrow(
        _item_rows(shingle_words), "item long, level int, short int, shingles array<long>, marks array<long>"), "items").distinct()
    kinds = items.select("level", "short").distinct().collect()
    levels, short = sorted({r["level"] for r in kinds if not r["short"]}), sorted({r["short"] for r in kinds} - {0})
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    marks = items.select("item", F.explode("marks").alias("mark"))
    search = _search(shingle_words, levels, short, _filter(marks.select(F.col("mark").alias("key"))),
                     _filter(items.select(F.explode("shingles").alias("key"))))
    near = staged(docs.mapInArrow(search, "doc long, shingles array<long>, marks array<long>"), "passages")
    held = near.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles")) if short else near
    pairs = near.select("doc", F.explode("marks").alias("mark")).join(marks, "mark").select("doc", "item").distinct()
    wanted = items.select("item", F.col("shingles").alias("asked"))
    found = (pairs.join(wanted, "item").join(held.select("doc", "shingles"), "doc")
             .withColumn("n_shared", F.size(F.array_intersect("shingles", "asked")).cast("long"))
             .withColumn("n_item", F.size("asked").cast("long"))
             .where(100 * F.col("n_shared") >= percent * F.col("n_item")))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "n_shared", "n_item",
                        (F.col("n_shared") / F.col("n_item")).alias("containment"))
