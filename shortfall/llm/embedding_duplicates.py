"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from blocks of vectors with equal random signs and is
refined by comparing the neighbours of every vector with each other (Dong, Moses
and Li, 2011). Vectors joined by links form components; the search is repeated with
lists that admit only vectors of other components, so that a vector's many copies do
not hide its other links. Links within a component are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.llm.components import connected_components
from shortfall.llm.staging import staged

NEIGHBOURS = 8
TABLES = 6
#: Rows that are compared with each other at once.
BLOCK = 512
#: Vectors with links that the audit wants to see, and how many vectors it compares with all rows at once.
AUDITED = 256
ASKED = 2048
#: Share of the audited links that must be found before the search ends.
RECALL = 0.98
_PAIRS = "id long, other long, cosine double"


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a finite vector that is not zero."""
    values = F.col("embedding")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("label").isNotNull() & values.isNotNull() & fine & F.exists(values, lambda x: x != 0))


def _signs(bits: int, seed: int):
    """The vectors' sides of random planes, one code for each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column("embedding"))
                planes = np.random.default_rng(seed).standard_normal((unit.shape[1], TABLES * bits))
                side = (unit @ planes > 0).reshape(len(unit), TABLES, bits)
                codes = (side * (1 << np.arange(bits))).sum(2)
                yield batch.append_column("codes", pa.array(list(codes), pa.list_(pa.int64())))

    return run


def _block_neighbours(block: pa.Table) -> pa.Table:
    """The closest vectors of other components for each vector of a block."""
    ids, component = block.column("id").to_numpy(), block.column("component").to_numpy()
    unit = _unit(block.column("embedding").combine_chunks())
    close = unit @ unit.T
    close[component[:, None] == component] = -2
    k = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-close, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
    cosine = np.take_along_axis(close, best, 1).reshape(-1)
    other = cosine > -2
    return pa.table({"id": np.repeat(ids, k)[other], "other": ids[best].reshape(-1)[other], "cosine": cosine[other]})


def _best(pairs: DataFrame) -> DataFrame:
    """The closest neighbours of each vector."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cosine"), "other"))
    once = pairs.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    return once.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the neighbours of one vector with each other, if their components differ."""
    for batch in batches:
        lists = batch.column("near")
        if not len(lists):
            continue
        sizes = np.diff(lists.offsets.to_numpy())
        inner = lists.flatten()
        ids, unit = inner.field("other").to_numpy(), _unit(inner.field("embedding"))
        component = inner.field("component").to_numpy()
        ends = np.cumsum(sizes)
        for size in np.unique(sizes[sizes > 1]).tolist():
            at = (ends[sizes == size] - size)[:, None] + np.arange(size)
            for part in np.array_split(at, -(-len(at) // 4096)):
                close = np.einsum("gid,gjd->gij", unit[part], unit[part], optimize=True)
                g, i, j = np.nonzero(component[part][:, :, None] != component[part][:, None, :])
                yield pa.RecordBatch.from_arrays([pa.array(ids[part[g, i]]), pa.array(ids[part[g, j]]),
                                                  pa.array(close[g, i, j])], names=["id", "other", "cosine"])


def _neighbours(members: DataFrame, bits: int, seed: int) -> DataFrame:
    """Lists of the closest vectors of other components, from new sign tables and one descent."""
    types = {f.name: f.dataType.simpleString() for f in members.schema}
    coded = staged(members.mapInArrow(_signs(bits, seed), ", ".join(f"{k} {t}" for k, t in types.items())
                                      + ", codes array<long>"), "codes")
    placed = coded.select(*types, F.posexplode("codes").alias("table", "code"))
    key = ["label", "table", "code"]
    sizes = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = placed.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("id", "table", F.lit(seed)), "parts"))
    lists = staged(_best(blocks.groupBy(*key, "part").applyInArrow(_block_neighbours, _PAIRS)), "neighbours")
    vectors = coded.select(F.col("id").alias("other"), "embedding", "component")
    near = lists.join(vectors, "other").groupBy("id").agg(
        F.collect_list(F.struct("other", "embedding", "component")).alias("near"))
    return staged(_best(lists.union(near.select("near").mapInArrow(_meet, _PAIRS))), "neighbours")


def _audited_links(rows: DataFrame, threshold: float) -> DataFrame:
    """All links of some vectors, found by comparing them with all rows.

    Vectors are drawn by a hash until ``AUDITED`` of them have links; where links are
    too rare for that, every vector is compared.
    """
    parts, links, seen = -(-rows.count() // ASKED), None, 0
    for part in range(max(parts, 1)):
        some = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))) == part).toArrow()
        ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
        asked = _unit(some.column("embedding").combine_chunks()) if len(ids) else None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows if len(ids) else 0, BLOCK):
                    own = batch.slice(at, BLOCK)
                    others = own.column("id").to_numpy()
                    # Above the threshold by more than rounding: what is audited can be found again.
                    linked = (_unit(own.column("embedding")) @ asked.T >= threshold + 1e-12) & (others[:, None] != ids) & (
                        own.column("label").to_numpy(zero_copy_only=False)[:, None] == labels)
                    i, j = np.nonzero(linked)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[j]), pa.array(others[i])], names=["id", "other"])

        found = staged(rows.mapInArrow(run, "id long, other long"), "audit")
        links = found if links is None else links.union(found)
        seen += found.select("id").distinct().count()
        if seen >= AUDITED:
            break
    return links


def _recall(audited: DataFrame, components: DataFrame) -> float:
    """Share of its links that a vector has in its own component, on average over the audited ones."""
    own = components.select(F.col("node").alias("id"), F.col("component").alias("own"))
    theirs = components.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
    held = F.coalesce(F.col("own") == F.col("theirs"), F.lit(False)).cast("int")
    share = audited.join(own, "id", "left").join(theirs, "other", "left").groupBy("id").agg(F.avg(held).alias("share"))
    found = share.agg(F.avg("share")).first()[0]
    return 1.0 if found is None else found


def _counted(threshold: float):
    """Links of the left rows of a block with its right rows."""

    def run(block: pa.Table) -> pa.Table:
        left, right = (block.filter(pa.array(block.column("side").to_numpy() == s)) for s in (0, 1))
        if not left.num_rows or not right.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        ids = left.column("id").to_numpy()
        close = _unit(left.column("embedding").combine_chunks()) @ _unit(right.column("embedding").combine_chunks()).T
        linked = ((close >= threshold) & (ids[:, None] != right.column("id").to_numpy())
                  & (left.column("component").to_numpy()[:, None] == right.column("component").to_numpy()))
        return pa.table({"id": ids, "n": linked.sum(1).astype(np.int64)})

    return run


def _link_counts(rows: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Links of every vector within its component, compared block by block."""
    sizes = components.groupBy("component").agg(F.count("*").alias("m"))
    shared = max(1, components.count() // BLOCK)
    parts = F.ceil(F.col("m") / BLOCK).cast("int")
    members = (rows.join(components.withColumnRenamed("node", "id"), "id").join(sizes, "component")
               .withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    group = F.when(F.col("parts") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(shared))).otherwise(F.col("component"))
    members = members.select(group.alias("group"), "id", "component", "embedding", "part", "with")
    left = members.select("group", F.col("part").alias("i"), F.col("with").alias("j"), "id", "component", "embedding",
                          F.lit(0).alias("side"))
    right = members.select("group", F.col("with").alias("i"), F.col("part").alias("j"), "id", "component", "embedding",
                           F.lit(1).alias("side"))
    return (left.union(right).groupBy("group", "i", "j").applyInArrow(_counted(threshold), "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n_links")))


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, seed: int = 1) -> DataFrame:
    """Link vectors of equal label whose cosine reaches the threshold.

    ``vectors`` has ``vec_id`` (distinct, not null), ``embedding`` (arrays of one
    length) and ``label``. Returns for every row ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable by links, its own included) and ``kept``.
    Rows without a label, and vectors that are null, zero or hold a null or
    non-finite number, are linked with nothing. Cosines are in double precision.
    Equal vectors are links like others. Other columns are not read.

    The search ends when a turn finds no link between two components and the audited
    vectors have nearly all of their links; until then each turn adds sign tables.
    """
    rows = staged(_usable(vectors).select(F.col("vec_id").cast("long").alias("id"), "label", "embedding"), "vectors")
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = max(1, int(largest / (BLOCK / 2)).bit_length())
    audited = _audited_links(rows, threshold)
    components = connected_components(rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0))
    for turn in count():
        members = rows.join(components.withColumnRenamed("node", "id"), "id", "left").select(
            *rows.columns, F.coalesce("component", "id").alias("component"))
        links = _neighbours(members, bits, seed + turn).where(F.col("cosine") >= threshold).select("id", "other")
        if not links.isEmpty():
            components = connected_components(links.union(components).toDF("a", "b"))
        elif _recall(audited, components) >= RECALL:
            break
    counts = _link_counts(rows, components, threshold)
    found = (vectors.select(F.col("vec_id").cast("long").alias("id"))
             .join(components.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left"))
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"), (component == F.col("id")).alias("kept"))
