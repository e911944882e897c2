"""Data-quality checks on the raw feed and the town dimension.

Each check is a column predicate, so one scan evaluates all of them and the
report is a grouped count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamlake.functions.timefn import MICROS_PER_HOUR, micros_between
from roamlake.schemas import EVENT_COLUMNS, EVENT_TYPES


def _lat_bad() -> Column:
    return ~F.col("latitude").between(-90.0, 90.0)


def _lon_bad() -> Column:
    return ~F.col("longitude").between(-180.0, 180.0)


def out_of_range() -> Column:
    """Latitude outside [-90, 90] or longitude outside [-180, 180]."""
    return F.coalesce(_lat_bad(), F.lit(False)) | F.coalesce(_lon_bad(), F.lit(False))


def half_position() -> Column:
    return F.col("latitude").isNull() != F.col("longitude").isNull()


def nan_position() -> Column:
    return F.coalesce(F.isnan("latitude"), F.lit(False)) | F.coalesce(F.isnan("longitude"), F.lit(False))


def bad_type() -> Column:
    return ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))


def event_defects() -> list[tuple[str, Column]]:
    """(reason, predicate) for every per-row defect except repeats."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    located = both & ~F.isnan("latitude") & ~F.isnan("longitude")
    t = F.col("event_type")
    return [
        ("bad_type", bad_type()),
        ("half_position", half_position()),
        ("nan_position", nan_position()),
        ("out_of_range", out_of_range()),
        ("zero_position", both & (F.col("latitude") == 0) & (F.col("longitude") == 0)),
        ("missing_timezone", located & F.col("timezone").isNull()),
        ("missing_recipient", (t == "message") & F.col("recipient_id").isNull()),
        ("missing_channel", (t == "subscription") & F.col("channel_id").isNull()),
        (
            "missing_type_id",
            ((t == "reaction") & F.col("reaction_id").isNull())
            | ((t == "subscription") & F.col("subscription_id").isNull())
            | ((t == "registration") & F.col("registration_id").isNull()),
        ),
        ("future_time", F.col("time_utc") > F.col("ingested_at")),
    ]


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the checks a row fails."""
    return F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
        lambda x: x.isNotNull(),
    )


def event_quality_report(raw: DataFrame) -> DataFrame:
    """Rows per (ingest_date, reason); a row counts once per defect."""
    w = Window.partitionBy("event_id").orderBy("ingested_at")
    checks = event_defects() + [("repeat", F.row_number().over(w) > 1)]
    r = raw.select(F.to_date("ingested_at").alias("ingest_date"), reasons(checks).alias("_r"))
    return r.select("ingest_date", F.explode("_r").alias("reason")).groupBy("ingest_date", "reason").agg(
        F.count("*").alias("rows")
    )


def client_defects(kept: DataFrame, clients: DataFrame) -> DataFrame:
    """Events, devices and defects per client platform and app version.

    ``kept`` holds one row per event and ``clients`` at most one.  Events without
    a client count under NULL platform and version.  Collapsing repeated events
    has dealt them by event_id already, so the join only moves the clients.
    """
    checks = dict(event_defects())
    unusable = ("half_position", "nan_position", "out_of_range", "zero_position")
    defects = {
        "future_time": checks["future_time"],
        "missing_timezone": checks["missing_timezone"],
        "bad_position": F.size(reasons([(name, checks[name]) for name in unusable])) > 0,
    }
    marked = kept.select("event_id", *[found.alias(name) for name, found in defects.items()])
    return marked.join(clients, "event_id", "left").groupBy("platform", "app_version").agg(
        F.count("*").alias("events"),
        F.count_distinct("device_id").alias("devices"),
        *[F.count_if(name).alias(name) for name in defects],
    )


def validate_events(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine) of deduplicated events; quarantine adds ``reason``."""
    checks = [
        ("bad_type", bad_type()),
        ("half_position", half_position()),
        ("nan_position", nan_position()),
        ("out_of_range", out_of_range()),
    ]
    r = kept.withColumn("_r", reasons(checks))
    good = r.filter(F.size("_r") == 0).drop("_r")
    bad = r.filter(F.size("_r") > 0).withColumn("reason", F.array_join("_r", ",")).drop("_r")
    return good, bad


LATE_BUCKETS = (
    ("negative", None, 0),
    ("under_1h", 0, 1),
    ("1h_to_1d", 1, 24),
    ("1d_to_3d", 24, 72),
    ("3d_to_7d", 72, 168),
    ("7d_to_30d", 168, 720),
    ("over_30d", 720, None),
)


def late_arrival_report(first_landed: DataFrame) -> DataFrame:
    """Events per landing-delay bucket, with share and the largest delay in hours."""
    d = micros_between("time_utc", "ingested_at")
    bucket = None
    for name, lo, hi in LATE_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= F.lit(lo * MICROS_PER_HOUR))
        if hi is not None:
            cond = cond & (d < F.lit(hi * MICROS_PER_HOUR))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    x = first_landed.select(bucket.alias("delay_bucket"), d.alias("_d"))
    g = x.groupBy("delay_bucket").agg(F.count("*").alias("events"), F.max("_d").alias("_m"))
    total = F.sum("events").over(Window.partitionBy())
    return g.select(
        "delay_bucket",
        "events",
        (F.col("events") / total).alias("share"),
        (F.col("_m") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Events landed more than once: copies, distinct versions and landing span.

    Only the repeated event ids are grouped by all their columns, so the wide
    grouping touches a small share of the feed.
    """
    g = raw.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).filter(F.col("copies") > 1)
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]
    rep = raw.join(g.select("event_id"), "event_id", "left_semi")
    versions = rep.groupBy("event_id", *others).agg(F.count("*").alias("_n")).groupBy("event_id").agg(
        F.count("*").alias("versions")
    )
    return g.join(versions, "event_id").select(
        "event_id", "copies", "versions", "first_ingested_at", "last_ingested_at"
    )


def overlapping_town_ids(cities: DataFrame, deg: float = 0.02) -> DataFrame:
    """city_id of towns with another town strictly within ``deg`` in both coordinates.

    Towns are bucketed into cells of side ``deg``; each town meets only the
    towns of the 5 x 5 cells around it.
    """
    offs = F.array(*[F.lit(k) for k in (-2, -1, 0, 1, 2)])
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    t = cities.filter(ok).select(
        "city_id",
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / deg).cast("long").alias("_i"),
        F.floor(F.col("longitude") / deg).cast("long").alias("_j"),
    )
    probe = (
        t.select(
            F.col("city_id").alias("_a"),
            F.col("latitude").alias("_alat"),
            F.col("longitude").alias("_alon"),
            "_i",
            "_j",
        )
        .withColumn("_di", F.explode(offs))
        .withColumn("_dj", F.explode(offs))
        .select("_a", "_alat", "_alon", (F.col("_i") + F.col("_di")).alias("_i"), (F.col("_j") + F.col("_dj")).alias("_j"))
    )
    j = probe.join(t, ["_i", "_j"]).filter(
        (F.col("_a") != F.col("city_id"))
        & (F.abs(F.col("_alat") - F.col("latitude")) < deg)
        & (F.abs(F.col("_alon") - F.col("longitude")) < deg)
    )
    return j.select(F.col("_a").alias("city_id")).distinct()


def city_table_validation(cities: DataFrame) -> DataFrame:
    """(city_id, problem, city) per problem of each town."""
    w = Window.partitionBy("city")
    c = cities.withColumn("_same", F.count("*").over(w))
    ov = overlapping_town_ids(cities).withColumn("_ov", F.lit(True))
    c = c.join(ov, "city_id", "left")
    checks = [
        ("missing_timezone", F.col("timezone").isNull()),
        ("untrimmed_name", F.col("city").rlike(r"^\s|\s$")),
        ("repeated_blanks", F.col("city").contains("  ")),
        ("duplicate_name", F.col("_same") > 1),
        ("out_of_range", out_of_range()),
        ("box_overlap", F.coalesce(F.col("_ov"), F.lit(False))),
    ]
    r = c.select("city_id", "city", reasons(checks).alias("_r"))
    return r.select("city_id", F.explode("_r").alias("problem"), "city")
