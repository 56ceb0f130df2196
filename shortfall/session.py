"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_ROOT = "shortfall"
#: Rows that one task sorts or groups on average at most.
TASK_ROWS = 500_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shortfall", driver_memory: str | None = None) -> SparkSession:
    """Return a session configured the way the library expects.

    AQE is on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC so dates parsed from text never move.
    On a cluster, pass the cluster master and set ``shuffle_partitions`` to
    about two to three times the total executor cores (for example 20,000 on
    1,000 executors of 8 cores): AQE then merges small partitions toward the
    advisory size, and the largest shuffles (the pivot cells, the snapshot
    de-duplication) still get partitions of a few hundred MB.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    When the session names no checkpoint folder and runs in local mode (tests,
    a laptop), a fresh scratch folder is created and registered as the
    checkpoint folder. On a cluster an unset folder is an error: a
    machine-local folder would lose data when an executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    scratch = tempfile.mkdtemp(prefix="shortfall-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def computed_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint, for jobs that use it several times."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(df: DataFrame) -> int:
    """Shuffle partitions for ``df``: the session's number, and more when they would hold over ``TASK_ROWS`` rows."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt out by a hash of ``columns``, to more tasks when there are more rows.

    Up to the session's number of partitions, Spark may still join small ones.
    """
    n = task_count(df)
    usual = n == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*columns) if usual else df.repartition(n, *columns)


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one job's outputs."""
    return f"{shared_root(spark).rstrip('/')}/{_WORK_ROOT}/{label}-{uuid.uuid4().hex[:12]}"
