"""The quarantine split: every enriched row lands in exactly one table."""

from __future__ import annotations

from leito.operators import quality as Q
from leito.operators import staging as S
from leito.schemas import ENRICHED_SCHEMA
from leito.sources import catalog
from leito.sources.chapters import ChapterLookup
from tests.conftest import as_bag, data_root


def test_split_keeps_every_row_once(spark, scratch):
    data_dir = str(data_root() / "odd")
    lookup = ChapterLookup.from_dataframe(catalog.chapters(spark, data_dir))
    enriched = S.enrich_admissions(S.stage_admissions(catalog.admissions(spark, data_dir)), lookup)
    Q.write_quarantine_split(enriched, scratch)
    passed = Q.read_passed(spark, scratch)
    held = Q.read_quarantine(spark, scratch)
    assert passed.columns == enriched.columns
    assert held.columns == [*enriched.columns, "reasons"]
    assert all(r.reasons for r in held.select("reasons").collect())
    together = passed.collect() + held.drop("reasons").collect()
    assert as_bag(together) == as_bag(enriched.collect())


def test_split_without_failures_gives_an_empty_quarantine(spark, scratch):
    rows = [(2024, "SP", "A01", 2, 10.0, 0, 30, "1", "350000", 5.0, "short", "Infecciosas")]
    df = spark.createDataFrame(rows, ENRICHED_SCHEMA)
    Q.write_quarantine_split(df, scratch)
    assert Q.read_quarantine(spark, scratch).count() == 0
    assert Q.read_passed(spark, scratch).count() == 1
