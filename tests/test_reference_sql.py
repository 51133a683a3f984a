"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from leito.plans import jobs
from tests.conftest import SQL_DIR, assert_same_rows, data_root

SQL_FILES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(spark, name, scale):
    data_dir = data_root() / scale
    if not (data_dir / "admission_records.parquet").exists():
        data_dir = data_root().parent / scale
    if not (data_dir / "admission_records.parquet").exists():
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, str(data_dir))
    assert_same_rows(df, (SQL_DIR / f"{name}.sql").read_text(), str(data_dir))
