"""Every job with reference SQL equals that SQL run by DuckDB on the same tables."""

import pytest

from roamlake.plans import jobs
from roamlake.plans.oracle import ORACLE_SQL
from tests.compare import compare, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_job_matches_reference_sql(spark, name, sf):
    lake = data_dir(sf)
    df = getattr(jobs, name)(spark, lake)
    diff = compare(df, duck(lake), ORACLE_SQL[name])
    assert diff is None, diff
