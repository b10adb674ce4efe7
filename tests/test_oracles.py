"""Each query with a SQL file stating what it returns is compared, as a bag of rows, with
DuckDB running that SQL over the same stored tables."""

from pathlib import Path

import pytest

from conftest import data_dir
from farehop import jobs
from oracle import compare

SQL_DIR = Path(__file__).resolve().parent.parent / "farehop" / "operators"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    diffs = compare(getattr(jobs, name)(spark, base), base, (SQL_DIR / f"{name}.sql").read_text())
    assert not diffs, "\n".join(diffs)
