"""Stored tables: the partitioned admission table, the marts and their cache.

The admission table lives under ``<root>/year=<year>/state=<state>/`` with
``source_key`` stored in every row. It only ever grows by appends: a month is
a file, a partition holds up to twelve of them, so replacing a partition on
ingest would delete the months already there. Reads declare the schema so
that ``year`` is a 64-bit integer and ``state`` keeps its case.

The marts are stored partitioned the same way, so a full rebuild replaces each
table while an incremental refresh replaces only the partitions it touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leito.operators.distribution import null_safe_join
from leito.schemas import ADMISSION_COLUMNS, ADMISSION_SCHEMA, MART_KEYS, PARTITION_COLUMNS

MART_NAMES = ("mart_avg_length_of_stay", "mart_total_cost", "mart_mortality_rate")

MART_SCHEMAS = {
    "mart_avg_length_of_stay": T.StructType(
        [
            T.StructField("diag_princ", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("avg_days", T.DoubleType()),
            T.StructField("year", T.LongType()),
            T.StructField("state", T.StringType()),
        ]
    ),
    "mart_total_cost": T.StructType(
        [
            T.StructField("diag_princ", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("sum_totalval", T.DoubleType()),
            T.StructField("year", T.LongType()),
            T.StructField("state", T.StringType()),
        ]
    ),
    "mart_mortality_rate": T.StructType(
        [
            T.StructField("diag_princ", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("avg_morte", T.DoubleType()),
            T.StructField("count_cases", T.LongType()),
            T.StructField("year", T.LongType()),
            T.StructField("state", T.StringType()),
        ]
    ),
}

MART_VALUE_COLUMNS = {
    "mart_avg_length_of_stay": ["avg_days"],
    "mart_total_cost": ["sum_totalval"],
    "mart_mortality_rate": ["avg_morte", "count_cases"],
}


def table_exists(spark: SparkSession, root: str) -> bool:
    """True when ``root`` exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(conf).exists(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table stored at ``path``.

    The stream source watches a folder; a table stored as one file is given
    as a glob that matches just that file.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def write_partitioned(records: DataFrame, root: str) -> None:
    """Append records under ``year=/state=`` folders, never replacing a partition.

    Rows are not shuffled before the write, so every file decoded by a task
    lands in that task's output and the job commits all of it or none.
    """
    (
        records.select(*ADMISSION_COLUMNS)
        .write.mode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def scan_partitioned(
    spark: SparkSession,
    root: str,
    min_year: int | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """The admission table with its path-derived year and state.

    Filters on the partition columns prune folders before any file is opened.
    """
    df = spark.read.schema(ADMISSION_SCHEMA).option("basePath", root).parquet(root)
    return filter_partitions(df, min_year, states)


def filter_partitions(df: DataFrame, min_year: int | None = None, states: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``year >= min_year`` and, when given, a state in ``states``."""
    if min_year is not None:
        df = df.where(F.col("year") >= F.lit(min_year))
    if states is not None:
        df = df.where(F.col("state").isin(*states))
    return df.select(*ADMISSION_COLUMNS)


def partitions_of(rows: DataFrame) -> list[tuple[int, str]]:
    """The distinct (year, state) of ``rows``: one entry per partition folder."""
    return [(r["year"], r["state"]) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()]


def only_partitions(table: DataFrame, wanted: Sequence[tuple[int, str]]) -> DataFrame:
    """Rows of the wanted partitions, by a filter on literals that keeps the others from being read."""
    states: dict[int, list[str]] = {}
    for year, state in wanted:
        states.setdefault(year, []).append(state)
    condition = F.lit(False)
    for year in sorted(states):
        condition = condition | ((F.col("year") == year) & F.col("state").isin(*sorted(states[year])))
    return table.where(condition)


def empty_partition(spark: SparkSession, root: str, year: int, state: str, schema: T.StructType = ADMISSION_SCHEMA) -> None:
    """Replace one partition's files by an empty one, for a partition that has lost all its rows."""
    fields = [f for f in schema if f.name not in PARTITION_COLUMNS]
    empty = spark.createDataFrame([], T.StructType(fields))
    empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/year={year}/state={state}")


def landed_table(spark: SparkSession, base: DataFrame | None, root: str | None) -> DataFrame:
    """Everything landed so far: an optional base table plus the table at ``root``.

    A missing ``root`` (no file landed there yet) contributes no rows.
    """
    parts = []
    if base is not None:
        parts.append(base.select(*ADMISSION_COLUMNS))
    if root is not None and table_exists(spark, root):
        parts.append(scan_partitioned(spark, root))
    if not parts:
        return spark.createDataFrame([], ADMISSION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Marts


def mart_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_marts(combined: DataFrame, root: str, partitions: str = "all") -> None:
    """Write the three marts from one combined frame (keys plus all four values).

    ``partitions="all"`` replaces each table in full; ``"touched"`` replaces
    only the (year, state) partitions present in ``combined`` and leaves the
    files of every other partition as they are.

    The marts are aggregates (at most one row per diagnosis code in each
    year and state), so hashing them on the partition columns before the
    write is a small shuffle that leaves one file per partition folder
    instead of one per writing task.
    """
    mode = {"all": "static", "touched": "dynamic"}[partitions]
    by_partition = combined.repartition(*PARTITION_COLUMNS)
    for name in MART_NAMES:
        cols = ["diag_princ", "description", *MART_VALUE_COLUMNS[name], *PARTITION_COLUMNS]
        (
            by_partition.select(*cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(mart_path(root, name))
        )
    MartCache.forget(combined.sparkSession, root)


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored mart with year and state first, as the mart queries return it."""
    path = mart_path(root, name)
    df = spark.read.schema(MART_SCHEMAS[name]).option("basePath", path).parquet(path)
    return df.select(*MART_KEYS, *MART_VALUE_COLUMNS[name])


def read_marts_combined(spark: SparkSession, root: str) -> DataFrame:
    """The three stored marts side by side, one row per group.

    Null keys are matched as equal; every group is in all three tables, so
    the joins are inner.
    """
    out = read_mart(spark, root, "mart_avg_length_of_stay")
    out = null_safe_join(out, read_mart(spark, root, "mart_total_cost"), MART_KEYS)
    out = null_safe_join(out, read_mart(spark, root, "mart_mortality_rate"), MART_KEYS)
    return out.select(*MART_KEYS, "avg_days", "sum_totalval", "avg_morte", "count_cases")


class MartCache:
    """The stored marts read once and kept in executor memory between requests.

    Dashboard requests (rankings for several thresholds) reuse the cached
    copies. Writing the marts drops them, so that the next request reads the new
    tables. :meth:`open` keeps one cache in all: opening another mart folder
    drops the copies of the one before. Copies end with their Spark application: a
    session that was stopped and started again reads the tables anew.
    """

    _open: dict[str, MartCache] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> MartCache:
        """The cache of the marts at ``root``, the same one for every request."""
        cls._forget_stopped(spark)
        for other in [r for r in cls._open if r != root]:
            cls._open.pop(other).refresh()
        return cls._open.setdefault(root, cls(spark, root))

    @classmethod
    def forget(cls, spark: SparkSession, root: str) -> None:
        """Drop the copies of the marts at ``root`` after they were rewritten."""
        cls._forget_stopped(spark)
        if root in cls._open:
            cls._open[root].refresh()

    @classmethod
    def _forget_stopped(cls, spark: SparkSession) -> None:
        """Let go of caches of applications that have ended; their memory went with them."""
        running = spark.sparkContext.applicationId
        cls._open = {root: cache for root, cache in cls._open.items() if cache.application == running}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.application = spark.sparkContext.applicationId
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_mart(self.spark, self.root, name).cache()
        return self._frames[name]

    def refresh(self) -> None:
        for df in self._frames.values():
            df.unpersist()
        self._frames.clear()
