"""Near-duplicate documents by similarity sketches, banding and exact checks.

Sketches follow Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching"
(2017): in each round every shingle falls into one hashed coordinate, earlier
rounds win, and a second set of rounds serves the coordinates one by one, so
every coordinate fills. Equal coordinates then estimate Jaccard similarity with
the concentration of independent hashes, at the cost of a few rounds a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.llm.components import connected_components
from shortfall.llm.staging import staged
from shortfall.llm.words import mix, shingle_sets, word_blocks

ROWS = 4
BANDS = 24
#: Checks of every group of copies against a few of its members, before the rest
#: is searched by rare shingles.
STAR_STEPS = 2
#: Different centres that a group has in one step, as its bands take turns.
CENTRES = 6
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` (at most 128) coordinates for each non-empty set of keys."""
    out = np.full((len(sets), size), _EMPTY, np.uint64)
    flat = out.reshape(-1)
    keys = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seeds = mix(np.arange(1, 2 * size + 1, dtype=np.uint64))
    for k in range(size):
        if not len(keys):
            return out
        scattered = mix(keys + seeds[k])
        cell = ((scattered >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        value = (np.uint64(k) << np.uint64(56)) | (mix(scattered) >> np.uint64(8))
        np.minimum.at(flat, owner * size + cell, value)
        live = np.unique(owner) if k else np.arange(len(sets))
        open_sets = np.zeros(len(sets), bool)
        open_sets[live] = (out[live] == _EMPTY).any(axis=1)
        keep = open_sets[owner]
        keys, owner = keys[keep], owner[keep]
    for k in range(size):
        if len(keys):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            value = np.minimum.reduceat(mix(mix(keys + seeds[size + k])) >> np.uint64(8), first)
            rows = owner[first]
            out[rows, k] = np.minimum(out[rows, k], (np.uint64(size + k) << np.uint64(56)) | value)
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """A key for each run of ``rows`` coordinates, distinct between bands."""
    parts = sketch.reshape(len(sketch), -1, rows)
    keys = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + parts[:, :, k])
    return keys


def _sketched(size: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                sets = shingle_sets(block, size)
                full = [k for k, s in enumerate(sets) if len(s)]
                bands = band_keys(similarity_sketch([sets[k] for k in full], ROWS * BANDS), ROWS).view(np.int64)
                counts = np.array([len(s) for s in sets])
                sums = [np.array([f(s) if len(s) else 0 for s in sets], np.uint64).view(np.int64)
                        for f in (lambda s: mix(s).sum(), lambda s: np.bitwise_xor.reduce(s * np.uint64(3) ^ s))]
                ends = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.last - block.first), pa.array(counts, pa.int64()),
                     pa.array(sums[0]), pa.array(sums[1]),
                     pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1)))], schema=schema)

    return run


def _shingled(size: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                sets = shingle_sets(block, size)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.last - block.first),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))], schema=schema)

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared")))
            .select("a", "b"))


def _sharing_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can be similar, by their rarest shingles.

    With shingles ordered from rare to frequent, two similar sets must share one
    before either has too few left for the overlap that the similarity needs
    (prefix filtering). Shingles of one document alone take up places in this order
    but find no partner, so copies with many changes of their own drop out early.
    """
    shingles = members.join(sets, "id").select("id", "n_shingles", "component", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    own = Window.partitionBy("id")
    ranked = shingles.join(common, "shingle").withColumn(
        "place", F.col("n_shingles") - F.count("*").over(own) + F.row_number().over(own.orderBy("df", "shingle")))
    rare = staged(ranked.where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n_shingles")).drop("df"), "rare")
    x, y = rare.alias("x"), rare.alias("y")
    overlap = F.ceil(percent * (F.col("x.n_shingles") + F.col("y.n_shingles")) / (100 + percent))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                  & (F.col("x.component") != F.col("y.component"))
                  & (F.col("x.place") <= F.col("x.n_shingles") - overlap + 1)
                  & (F.col("y.place") <= F.col("y.n_shingles") - overlap + 1)
                  ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _joined(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """``node`` and ``component`` of bucket members that links join; None without links.

    Copies are first checked against a few centres of their buckets only, which
    joins most of a large group at the cost of its size. Members of buckets that
    still hold several components are then searched for all links between these.
    """
    joined, members = None, buckets.withColumn("component", F.col("id"))
    for step in range(STAR_STEPS + 1):
        centres = members.groupBy("band").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(step), F.pmod("band", F.lit(CENTRES))), "id",
                           "n_shingles", "component")).alias("centre"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        beside = members.join(centres, "band")
        if step < STAR_STEPS:
            pairs = beside.where((F.col("component") != F.col("centre.component"))
                                 & (100 * F.least("n_shingles", "centre.n_shingles")
                                    >= percent * F.greatest("n_shingles", "centre.n_shingles")))
            pairs = pairs.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()
        else:
            pairs = _sharing_rare_shingles(beside.select("id", "n_shingles", "component").distinct(), sets, percent)
        found = staged(_confirmed(pairs, sets, percent), "links")
        if not found.isEmpty():
            joined = connected_components(found if joined is None else found.union(joined))
            if step < STAR_STEPS:
                members = staged(buckets.join(joined.withColumnRenamed("node", "id"), "id", "left")
                                 .withColumn("component", F.coalesce("component", "id")), "members")
    return joined


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` or more.

    Returns one row per document: the id, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest id reachable through links, its own included) and
    ``kept`` (whether it is that one). Ids must be distinct and not null. A null
    or blank text has no shingles and is linked with nothing; a text shorter than
    a shingle equals only texts with the same words. Letters A to Z count as
    lower case. Other columns are not read. An empty table gives an empty result.

    Texts with equal sets are taken together before any candidate is made, and
    every link is confirmed on full sets. Two texts of exactly the lowest
    similarity share a band with a chance of 1 - (1 - 0.8^4)^24, which leaves out
    three in a million; closer ones are surer.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = staged(source.mapInArrow(
        _sketched(shingle_words), "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    same = sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
    first = staged(same.agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "sets")
    bands = first.select(F.col("first_id").alias("id"), "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = staged(bands.join(shared, "band"), "buckets")
    wanted = source.join(buckets.select("id").distinct(), "id", "left_semi")
    sets = staged(wanted.mapInArrow(_shingled(shingle_words), "id long, shingles array<long>"), "shingles")
    joined = _joined(buckets, sets, percent)
    groups = first.select("set_a", "set_b", "n_shingles", "first_id")
    if joined is not None:
        groups = (groups.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
                  .withColumn("first_id", F.coalesce("component", "first_id")))
    found = sketches.join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("first_id", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        (component == F.col("id")).alias("kept"))
