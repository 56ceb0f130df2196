"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves. Each part of the dataset (such as a language) has a tree of its
own, and the roots of the parts are the leaves of the tree above. Every two
consecutive nodes make one node; a last node without a partner is hashed alone.

Leaves are proved by runs of consecutive rows. The proofs of a run share most of
their nodes (the octopus scheme of Aumasson and Endignoux, 2017): all nodes within
the run follow from its leaves, so only the few above it are fetched, once for the
whole run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.llm.staging import staged

#: Levels of the tree within one run, which holds two to this power leaves.
RUN_LEVELS = 12


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row's values: each as ``length:value``, or ``-`` if it is null."""
    texts = [c.cast("string") for c in fields]
    coded = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*coded).cast("binary"), 256)


def joined_digest(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def tree_levels(leaves: list[str], least: int = 0) -> list[list[str]]:
    """Nodes from the leaves up to a single one, over ``least`` steps at least."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= least:
        levels.append([joined_digest(levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def proof_steps(levels: list[list[str]], leaf: int) -> list[str]:
    """The sibling on each level: ``<`` or ``>`` for its side and its digest; empty without one."""
    steps = []
    for nodes in levels[:-1]:
        other = leaf ^ 1
        steps.append(("<" if other < leaf else ">") + nodes[other] if other < len(nodes) else "")
        leaf >>= 1
    return steps


def folded(leaf: str, steps: Sequence[str]) -> str:
    """The root that follows from a leaf and its proof."""
    return reduce(lambda node, s: joined_digest([s[1:], node] if s[:1] == "<" else [node, s[1:]]), steps, leaf)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place ``at`` within its ``part``, from 0, and the part's ``total``.

    Rows are sorted by ranges, so a part of any size is spread over many tasks; only
    row counts by task are summed up.
    """
    order = ["part", *order]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(sorted_rows.withColumn("id", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("task", F.shiftright("id", 33))
    part = Window.partitionBy("part")
    counts = rows.groupBy("part", "task").agg(F.count("*").alias("n"), F.min("id").alias("first")).select(
        "part", "task", (F.sum("n").over(part.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(part).alias("total"))
    return rows.join(counts, ["part", "task"]).withColumn("at", F.col("id") + F.col("shift")).drop("id", "task", "shift")


def _nodes_above(nodes: DataFrame) -> DataFrame:
    """All nodes from the roots of runs upwards: ``part``, ``level``, ``at``, ``total`` and ``digest``.

    ``nodes`` holds leaves, with their number in ``total``. Each turn takes the roots
    of all runs as the leaves of the next, so there are as many turns as runs fit into
    each other: three for 68 billion rows.
    """
    schema = "part string, level int, at long, total long, digest string"

    def summed(run: pa.Table) -> pa.Table:
        run = run.sort_by("at")
        first, level, total = run["at"][0].as_py(), run["level"][0].as_py(), run["total"][0].as_py()
        levels = tree_levels(run["digest"].to_pylist(), RUN_LEVELS if total > 1 << RUN_LEVELS else 0)
        out: list[tuple] = []
        for k, digests in enumerate(levels[1:] if level else levels[-1:], 1 if level else len(levels) - 1):
            out += [(level + k, (first >> k) + i, -(-total >> k), x) for i, x in enumerate(digests)]
        level, at, total, digest = zip(*out) if out else ([], [], [], [])
        return pa.table({"part": pa.array([run["part"][0].as_py()] * len(out), pa.string()), "level": pa.array(level, pa.int32()),
                         "at": pa.array(at, pa.int64()), "total": pa.array(total, pa.int64()),
                         "digest": pa.array(digest, pa.string())})

    level, found = 0, []
    turn = nodes.select("part", F.lit(0).alias("level"), "at", "total", F.col("leaf").alias("digest"))
    while True:
        runs = turn.withColumn("run", F.shiftright("at", RUN_LEVELS)).groupBy("part", "run")
        found.append(staged(runs.applyInArrow(summed, schema), "nodes"))
        level += RUN_LEVELS
        turn = found[-1].where((F.col("level") == level) & (F.col("total") > 1))
        if turn.isEmpty():
            return reduce(DataFrame.union, found)


def _part_roots(nodes: DataFrame) -> DataFrame:
    return nodes.where("total = 1").groupBy("part").agg(
        F.min_by("digest", "level").alias("subroot"), F.min("level").alias("height"))


def _proved(rows: DataFrame, nodes: DataFrame, top: DataFrame | None = None) -> DataFrame:
    """Add to placed leaves their ``proof``, the ``subroot`` of their part, the ``root`` and ``folded_root``.

    ``nodes`` are those above the leaves' runs. ``top`` has the proof of each part's root in the tree above; without it, the
    part's root is the root.
    """
    roots = _part_roots(nodes)
    runs = nodes.where(f"level = {RUN_LEVELS} or total = 1 and level < {RUN_LEVELS}").select("part", F.col("at").alias("run"))
    # The nodes that no leaf of the run leads to: one on each level above it, at most.
    above = F.when(F.col("height") > RUN_LEVELS, F.sequence(F.lit(RUN_LEVELS), F.col("height") - 1))
    missing = runs.join(roots, "part").select("*", F.explode_outer(above).alias("level")).withColumn(
        "own", F.expr(f"shiftright(run, level - {RUN_LEVELS})")).withColumn("at", F.col("own").bitwiseXOR(F.lit(1)))
    side = F.when(F.col("at") < F.col("own"), "<").otherwise(">")
    step = F.struct("level", F.coalesce(F.concat(side, "digest"), F.lit("")).alias("step"))
    fetched = missing.join(nodes.select("part", "level", "at", "digest"), ["part", "level", "at"], "left").groupBy(
        "part", "run", "subroot").agg(F.array_sort(F.collect_list(F.when(F.col("level").isNotNull(), step))).alias("steps"))
    fetched = fetched.select("part", "run", "subroot", F.col("steps.step").alias("steps"))
    if top is None:
        fetched = fetched.withColumn("root", F.col("subroot"))
    else:
        fetched = fetched.join(top, "part").withColumn("steps", F.concat("steps", "above")).drop("above")
    kept = [f for f in rows.schema.fields if f.name not in ("at", "total")]

    def proved(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        total = leaves["total"][0].as_py()
        levels = tree_levels(leaves["leaf"].to_pylist(), RUN_LEVELS if total > 1 << RUN_LEVELS else 0)
        above = fetched["steps"][0].as_py()
        proofs = [proof_steps(levels, k) + above for k in range(len(leaves))]
        back = [folded(claim, steps) for claim, steps in zip(leaves["claim"].to_pylist(), proofs)]
        out = leaves.select([f.name for f in kept]).append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([fetched[name][0].as_py()] * len(leaves), pa.string()))
        return out.append_column("folded_root", pa.array(back, pa.string()))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + ["proof array<string>", "subroot string", "root string", "folded_root string"])
    by_run = rows.withColumn("run", F.shiftright("at", RUN_LEVELS)).groupBy("part", "run")
    return by_run.cogroup(fetched.groupBy("part", "run")).applyInArrow(proved, schema)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Prove every row of a dataset against one root.

    ``rows`` has ``part`` (text or null), ``doc_id`` (long), ``leaf`` and ``claim``:
    the digest recorded for the row and the one found for it now. Leaves of a part
    ascend by ``doc_id``; parts ascend bytewise, null first. Equal or null ids are
    ordered by their digests, nulls first. Returns ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof`` (from the leaf upwards; see ``proof_steps``) and
    ``folded_root``, which equals ``root`` only if the claim is the leaf. An empty
    table gives an empty result.
    """
    named = F.when(F.col("part").isNotNull(), F.concat(F.lit("="), "part")).otherwise("")
    leaves = staged(_placed(rows.select(named.alias("part"), "doc_id", "leaf", "claim"), ["doc_id", "leaf"]), "placed")
    nodes = _nodes_above(leaves)
    parts = staged(_placed(_part_roots(nodes).select(
        F.lit("").alias("part"), F.col("part").alias("name"), F.col("subroot").alias("leaf"),
        F.col("subroot").alias("claim")), ["name"]), "parts")
    top = staged(_proved(parts, _nodes_above(parts)), "top")
    return _proved(leaves, nodes, top.select(F.col("name").alias("part"), F.col("proof").alias("above"), "root")).select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root")
