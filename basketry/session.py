"""Session helpers: a tuned local session and the shared work folder.

Jobs that must write intermediate or output tables put them under the folder
the cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local session without it gets a fresh folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Spark takes rows of unknown size for the largest table there can be.
_UNKNOWN_BYTES = 1 << 60


def build_session(master: str = "local[*]", app: str = "basketry",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and no web UI.

    ``shuffle_partitions`` suits small local data; without it Spark's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (seen transaction keys) can outgrow memory: keep it in RocksDB.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session (tests, a laptop) gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    path = tempfile.mkdtemp(prefix="basketry-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_parts(spark: SparkSession) -> int:
    """The parts a shuffle has in this session.

    Given to ``repartition`` it keeps small parts apart, for rows that grow to many times their number afterwards.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Stored bytes whose lines make up one part of a shuffle: some half a million order lines.
PART_BYTES = 8 << 20


def parts_for(df: DataFrame) -> list[int]:
    """How many parts a stored table needs in a shuffle, to put before the columns of ``repartition``.

    The session's number is fixed, so the rows that a task holds and sorts would grow with the
    table.  Where that number is enough, and where Spark can't tell the size, the list is empty
    and the session's number holds.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    parts = -(-size // PART_BYTES)
    return [parts] if shuffle_parts(df.sparkSession) < parts and size < _UNKNOWN_BYTES else []


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet")
