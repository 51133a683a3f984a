"""Physical plans keep the shapes the jobs are designed for.

These tests read the planned query, not its rows: the chapter lookup adds no
join, the marts share one exchange, manifest queries never read file
contents, partition filters reach the scan, and rankings never gather all
rows in one task.
"""

from __future__ import annotations

import re

import pytest

from leito.plans import jobs
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir():
    return str(data_root() / "sf0.01")


def test_chapter_lookup_needs_no_join_or_shuffle(spark, sf_dir):
    plan = plan_of(jobs.enrich_admissions(spark, sf_dir))
    assert "Join" not in plan
    assert "Exchange" not in plan


def test_mart_is_one_partially_aggregated_shuffle(spark, sf_dir):
    plan = plan_of(jobs.mart_mortality_rate(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Join" not in plan


def test_manifest_queries_never_read_file_contents(spark, sf_dir):
    for name in ("source_manifest", "filter_file_names", "filter_min_year", "count_eligible_files",
                 "pending_files", "landing_reconciliation"):
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(getattr(jobs, name)(spark, sf_dir)))
        assert schemas, name
        assert not any("content" in s for s in schemas), name


def test_year_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(jobs.scan_partitioned(spark, sf_dir))
    assert "GreaterThanOrEqual(year,2024)" in plan


def test_summaries_read_only_the_columns_they_use(spark, sf_dir):
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(jobs.state_year_summary(spark, sf_dir)))
    assert len(schema) == 1
    assert {c.split(":")[0] for c in schema[0].split(",")} == {"year", "state", "DIAS_PERM", "VAL_TOT", "MORTE"}


def test_top_k_merges_per_task_winners_only(spark, sf_dir):
    plan = plan_of(jobs.top_mortality_rate(spark, sf_dir))
    assert "TakeOrderedAndProject(limit=10" in plan


def test_per_group_rankings_limit_each_task_before_the_window(spark, sf_dir):
    plan = plan_of(jobs.top_diagnoses_per_state_year(spark, sf_dir))
    assert "WindowGroupLimit" in plan


# Jobs whose work includes decoding archive contents on the executors.
DECODING_JOBS = {"convert_archives", "validate_archives", "incremental_ingest", "backfill_ingest",
                 "incremental_ingest_stream", "refresh_models", "incremental_mart_refresh"}
PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def test_only_archive_decoding_runs_python(spark, sf_dir):
    names = [n for n in ("stage_admissions", "enrich_admissions", "mart_total_cost", "quality_report",
                         "cost_per_day_percentiles", "repeated_aih_numbers", "missing_monthly_files",
                         "top_diagnoses_per_state_year", "unparseable_measure_report", "source_manifest")
             if n not in DECODING_JOBS]
    for name in names:
        plan = plan_of(getattr(jobs, name)(spark, sf_dir))
        assert not any(node in plan for node in PYTHON_NODES), name
    plan = plan_of(jobs.convert_archives(spark, sf_dir))
    assert "MapInArrow" in plan
