"""The approximate reports stay within their stated accuracy."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from roamlake.plans import jobs
from tests.conftest import data_dir


def test_active_users_sketch_accuracy(spark):
    lake = data_dir("sf0.01")
    approx = jobs.zone_active_users_approx(spark, lake)
    exact = jobs.zone_events_mart(spark, lake).select("month", "week", "zone_id", "week_active_user")
    keys = ["month", "week", "zone_id"]
    j = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full")
    assert j.filter(F.col("active_users_approx").isNull() | F.col("week_active_user").isNull()).count() == 0
    bad = j.filter(
        ((F.col("week_active_user") < 100) & (F.col("active_users_approx") != F.col("week_active_user")))
        | (F.abs(F.col("active_users_approx") - F.col("week_active_user")) > 0.05 * F.col("week_active_user"))
    )
    assert bad.count() == 0


def test_stay_length_quantiles_are_within_rank_tolerance(spark):
    lake = data_dir("sf0.01")
    q = jobs.stay_length_quantiles_approx(spark, lake)
    stays = jobs.city_stays(spark, lake).select("city", "days")
    j = stays.join(q, "city")
    ranks = j.groupBy("city", "stays", "median_days", "p90_days").agg(
        F.count_if(F.col("days") <= F.col("median_days")).alias("r50"),
        F.count_if(F.col("days") <= F.col("p90_days")).alias("r90"),
        F.count_if(F.col("days") == F.col("median_days")).alias("hit50"),
        F.count_if(F.col("days") == F.col("p90_days")).alias("hit90"),
    )
    tol = F.greatest(F.lit(1.0), 0.01 * F.col("stays"))
    bad = ranks.filter(
        (F.abs(F.col("r50") - 0.5 * F.col("stays")) > tol + 1)
        | (F.abs(F.col("r90") - 0.9 * F.col("stays")) > tol + 1)
        | (F.col("hit50") == 0)
        | (F.col("hit90") == 0)
        | (F.col("median_days") > F.col("p90_days"))
    )
    assert bad.count() == 0
