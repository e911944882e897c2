import os
import tempfile

import pytest

from roamlake.plans import jobs
from roamlake.plans.oracle import ORACLE_SQL
from tests.compare import compare, duck
from tests.conftest import data_dir


def test_daily_refresh_reports_mart_sizes_and_reruns_identically(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lake = data_dir("sf0.001")
    first = {r[0]: r[1] for r in jobs.daily_mart_refresh(spark, lake, root, "2025-02-01 00:00:00").collect()}
    second = {r[0]: r[1] for r in jobs.daily_mart_refresh(spark, lake, root, "2025-02-01 00:00:00").collect()}
    assert first == second
    assert first["user_profile"] == jobs.user_profile_mart(spark, lake).count()
    assert first["zone_events"] == jobs.zone_events_mart(spark, lake).count()


def test_incremental_profile_equals_full_rebuild(spark):
    lake = data_dir("sf0.01")
    from roamlake.plans import marts
    from roamlake.sources import merge
    from roamlake.sources.tables import read_delta, read_events, table_path

    merged = merge.merge_event_delta(
        read_events(spark, table_path(lake, "geo_events")), read_delta(spark, table_path(lake, "event_delta"))
    )
    full = marts.user_profile(merged, jobs.towns_of(spark, lake))
    inc = jobs.user_profile_incremental(spark, lake)
    assert full.exceptAll(inc).count() == 0 and inc.exceptAll(full).count() == 0


def test_delta_merge_is_idempotent(spark):
    lake = data_dir("sf0.01")
    from roamlake.sources import merge
    from roamlake.sources.tables import read_delta, read_events, table_path

    raw = read_events(spark, table_path(lake, "geo_events"))
    delta = read_delta(spark, table_path(lake, "event_delta"))
    once = merge.merge_event_delta(raw, delta)
    twice = merge.merge_event_delta(once, delta)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("name", ["user_profile_mart", "zone_events_mart", "friend_recommendation_mart",
                                  "event_quality_report", "city_stays", "event_delta_audit", "implausible_moves",
                                  "registration_cohort_retention", "client_defect_report", "town_message_flows"])
def test_odd_tables_match_reference_sql(spark, name):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    diff = compare(getattr(jobs, name)(spark, lake), duck(lake), ORACLE_SQL[name])
    assert diff is None, diff
