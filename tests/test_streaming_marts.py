"""Streamed marts equal the batch marts, across restarts from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from leito.operators import marts as M
from leito.operators import staging as S
from leito.sources import catalog
from leito.sources.chapters import ChapterLookup
from leito.streaming import marts as SM
from tests.conftest import as_bag, data_root


def test_mortality_mart_stream_matches_batch_after_restart(spark, scratch):
    data_dir = str(data_root() / "sf0.01")
    raw = catalog.admissions(spark, data_dir)
    lookup = ChapterLookup.from_dataframe(catalog.chapters(spark, data_dir))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    source = f"{scratch}/records"
    first.write.mode("append").parquet(source)
    out, checkpoint = f"{scratch}/sums", f"{scratch}/checkpoint"
    SM.start_mortality_mart_stream(SM.stream_admissions(spark, source), out, checkpoint).awaitTermination()
    second.write.mode("append").parquet(source)
    SM.start_mortality_mart_stream(SM.stream_admissions(spark, source), out, checkpoint).awaitTermination()
    # A restart with nothing new must not count any row twice.
    SM.start_mortality_mart_stream(SM.stream_admissions(spark, source), out, checkpoint).awaitTermination()
    streamed = SM.mortality_mart_from_sums(spark.read.parquet(out), lookup)
    batch = M.mart_mortality_rate(M.mart_stats(S.stage_admissions(raw), lookup))
    assert as_bag(streamed.collect()) == as_bag(batch.collect())


def test_partition_count_stream_counts_records_and_files(spark, scratch):
    data_dir = str(data_root() / "sf0.01")
    raw = catalog.admissions(spark, data_dir)
    source = f"{scratch}/records"
    for part in raw.randomSplit([0.3, 0.3, 0.4], seed=5):
        part.write.mode("append").parquet(source)
    out, checkpoint = f"{scratch}/counts", f"{scratch}/checkpoint"
    records = SM.stream_admissions(spark, source, max_files_per_trigger=2)
    SM.start_partition_count_stream(records, out, checkpoint).awaitTermination()
    got = SM.partition_counts_from_files(spark.read.parquet(out)).collect()
    want = (
        raw.groupBy("year", "state")
        .agg(F.count("*").alias("records"), F.countDistinct("source_key").alias("files"))
        .collect()
    )
    assert as_bag(got) == as_bag(want)
