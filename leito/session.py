"""Session settings and the shared working folder.

Intermediate tables (checkpoints, staged rewrites, stream checkpoints) go to the
shared folder the cluster names in ``spark.checkpoint.dir``, never to a
machine-local temporary folder, so that they survive the loss of an executor.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings this package is tuned for; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


# Bytes of input one shuffle partition or one scan split should hold. Admission files are
# compressed well: a task that keeps a row for each of their records needs ten times as much memory.
TARGET_PARTITION_BYTES = 32 * 1024 * 1024

# What Spark uses when nobody has chosen a number of shuffle partitions.
SPARK_DEFAULT_PARTITIONS = "200"

# Where a session keeps the number of shuffle partitions that this package chose for it.
CHOSEN_PARTITIONS = "spark.leito.shuffle.partitions"


def shuffle_partitions_for(
    input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8
) -> int:
    """Initial shuffle partitions giving each about ``target_bytes`` of input.

    Adaptive execution merges partitions that turn out small after partial
    aggregation, so the count is sized for the widest shuffle (the raw rows).
    """
    wanted = -(-max(int(input_bytes), 0) // target_bytes)
    return max(minimum, wanted)


def scale_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Partition sizing for a run over ``input_bytes`` of admission files."""
    size = f"{target_bytes // (1024 * 1024)}m"
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, target_bytes)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * target_bytes // (1024 * 1024)}m",
    }


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def size_for_input(spark: SparkSession, path: str) -> None:
    """Apply :func:`scale_conf` for the table at ``path``, unless the session sets its own partitions.

    A session that has read a small table gets more partitions for a larger one, but never
    fewer for a smaller one: a query on the larger table may still wait to run.
    """
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    chosen = partitions == spark.conf.get(CHOSEN_PARTITIONS, None)
    if not chosen and partitions != SPARK_DEFAULT_PARTITIONS:
        return
    conf = scale_conf(path_bytes(spark, path))
    wanted = conf["spark.sql.shuffle.partitions"]
    if chosen and int(wanted) <= int(partitions):
        return
    for k, v in {**conf, CHOSEN_PARTITIONS: wanted}.items():
        spark.conf.set(k, v)


def build_session(master: str | None = None, app_name: str = "leito", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, for those that don't have it installed."""
    root = Path(__file__).resolve().parent.parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='leito-')}/leito", "zip", root, "leito")
    spark.sparkContext.addPyFile(archive)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raise when none is configured."""
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/leito-{label}-{uuid.uuid4().hex[:12]}"
