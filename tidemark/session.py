"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python worker is sent at once.
BATCH_BYTES = 4 * 1024 * 1024


PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """A starting shuffle partition count for an input of ``input_bytes``.

    AQE can merge small shuffle partitions but never splits large ones
    (except skewed join sides), so the count it starts from must be large
    enough for the biggest shuffle: about one partition per
    ``partition_bytes`` of input, and at least three per core.  Most shuffles
    here follow a partial aggregate and are far smaller; AQE coalesces them.
    """
    return max(3 * cores, -(-input_bytes // partition_bytes))


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession configured for these jobs.

    AQE re-plans joins (broadcasting a side only when its measured size is
    under the threshold), coalesces small shuffle partitions toward 128 MB
    and splits skewed join partitions.  ``shuffle_partitions`` is the count
    shuffles start from; size it with ``shuffle_partitions_for``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver found it.

    On machines without that folder the library must be installed or sent with
    ``spark-submit --py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, home]))


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about ``BATCH_BYTES``, unless the session has a limit of its own.

    Spark and the worker each hold a batch in every running task, so whole texts in batches of
    Spark's usual 64 MB take up much of an executor's memory outside its heap.
    """
    if spark.conf.get(BATCH_KEY, None) is None:
        spark.conf.set(BATCH_KEY, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` computed once into the shared checkpoint folder, whether or not the session has set one."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join a base folder or URI with further path parts."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
