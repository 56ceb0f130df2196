"""Uniformly shuffled shards of exact size, by a hypergeometric communication matrix.

How many rows each partition sends to each shard is drawn so that the whole is a
uniform random permutation: partitions permute their rows, send them on by these
counts, and every shard permutes again, in cells that a task can hold. Whole documents
are sent, and each shard is written as files of its own. As all text is written twice
and shuffled once, its files are compressed harder than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shortfall.llm.staging import staged

#: Rows that one cell of a shard holds on average at most; a task permutes one cell.
CELL_ROWS = 10_000
_NUMPY_LIMIT = 1_000_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows are good, for populations of any size."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, taken))
    total = good + bad
    low, high = max(0, taken - bad), min(good, taken)

    def weight(k: int) -> float:
        return -sum(math.lgamma(x + 1) for x in (k, good - k, taken - k, bad - taken + k))

    centre = taken * good / total
    spread = math.sqrt(centre * (bad / total) * ((total - taken) / (total - 1)) + 0.5)
    top = weight(min(high, max(low, (taken + 1) * (good + 1) // (total + 2))))
    width = math.sqrt(8 / math.e) * spread + 3 - 2 * math.sqrt(3 / math.e)
    while True:  # ratio of uniforms (Stadlober 1989)
        u, v = 1 - rng.random(), rng.random()
        k = math.floor(centre + 0.5 + width * (v - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= weight(k) - top:
            return k


def sent_counts(part: int, sizes_before: np.ndarray, shards: np.ndarray, seed: int) -> np.ndarray:
    """The partition's row of the matrix: its number of rows for each shard.

    Partitions are halved again and again, and each half's share of every shard is
    drawn from a generator named after the half. So every task finds its own row,
    all rows fit together, and nobody holds the whole matrix.
    """
    first, last, left = 0, len(sizes_before) - 1, shards.copy()
    while last - first > 1:
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        need, rest = int(sizes_before[middle] - sizes_before[first]), int(left.sum())
        half = np.zeros_like(left)
        for k, size in enumerate(left.tolist()):
            rest -= size
            half[k] = hypergeometric(rng, size, rest, need) if need else 0
            need -= int(half[k])
        if part < middle:
            last, left = middle, half
        else:
            first, left = middle, left - half
    return left


def _dealt(parts: np.ndarray, before: np.ndarray, shards: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, dealt = -1, np.zeros(0, np.int64)
        for batch in batches:
            at = batch.column("at").to_numpy()
            shard = np.empty(len(at), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(at >> 33)) + 1).tolist(), len(at)] if len(at) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if part != at[a] >> 33:
                    part = int(at[a] >> 33)
                    place = int(np.searchsorted(parts, part))
                    counts = sent_counts(place, before, shards, seed)
                    dealt = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(shards)), counts))
                shard[a:b] = dealt[at[a:b] & ((1 << 33) - 1)]
            yield batch.append_column("shard", pa.array(shard))

    return run


def uniform_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal every document to one of ``shards`` shards, sizes at most one apart, and write the shards.

    Returns the written documents with all their columns, ``shard`` and ``slot`` (place
    in the shard, from 0 without gaps); columns of these two names are replaced. Every
    shard has a folder of files, in each of which rows lie by slot. Every order of the
    rows over shards and slots is equally likely; equal texts are dealt one by one like
    all others. Ids may repeat or be null, an empty table gives an empty result, and
    shards stay empty when there are fewer rows than shards. For the same files, read in
    the same way, and the same seed the result is the same.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = staged(docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("at")), "rows", codec="zstd")
    sizes = sorted(rows.groupBy(F.shiftright("at", 33).alias("part")).count().collect())
    before = np.concatenate([[0], np.cumsum([r[1] for r in sizes], dtype=np.int64)]).astype(np.int64)
    low, more = divmod(int(before[-1]), shards)
    held = np.array([low + (shard < more) for shard in range(shards)], np.int64)
    order, deal = F.xxhash64("at", F.lit(seed)), _dealt(np.array([r[0] for r in sizes]), before, held, seed)

    def dealt(some: DataFrame) -> DataFrame:
        return some.mapInArrow(deal, StructType([*some.schema.fields, StructField("shard", LongType())])).withColumn(
            "cell", F.pmod(F.xxhash64(order), F.lit(-(-(low + 1) // CELL_ROWS))))

    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt(rows.select("at")).groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    again = Window.partitionBy("shard", "cell").orderBy(order, "at")
    placed = dealt(rows).withColumn("rank", F.row_number().over(again) - 1).join(starts, ["shard", "cell"])
    return staged(placed.select("doc.*", (F.col("start") + F.col("rank")).cast("long").alias("slot"),
                                F.col("shard").cast("int").alias("shard")), "shards", "shard", codec="zstd")
