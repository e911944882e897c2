import datetime as dt

from pyspark.sql import functions as F

from roamlake.operators import social
from roamlake.operators.spatial import TownIndex, pairs_within_radius
from roamlake.plans import marts
from roamlake.schemas import EVENT_SCHEMA


def _events(spark, rows):
    cols = [f.name for f in EVENT_SCHEMA.fields]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in full], EVENT_SCHEMA)
    return df


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_friend_recommendation_case(spark):
    rows, eid = [], 0

    def add(**kw):
        nonlocal eid
        eid += 1
        kw.setdefault("time_utc", _ts("2024-01-01 00:00:00"))
        kw.setdefault("ingested_at", _ts("2024-01-02 00:00:00"))
        rows.append(dict(event_id=eid, **kw))

    lat = {1: 0.0, 2: 0.00899, 3: -0.009, 4: 0.001, 5: 0.002}
    channels = {1: [10, 11], 2: [10, 11], 3: [10], 4: [10], 5: [12], 6: [10]}
    sends = {1: 99, 2: 99, 3: 99, 4: 1, 5: 99}
    for u, la in lat.items():
        add(user_id=u, event_type="message", latitude=la, longitude=0.0, timezone="Australia/Sydney", recipient_id=sends[u])
    for u, chs in channels.items():
        for c in chs:
            add(user_id=u, event_type="subscription", channel_id=c, subscription_id=1000 + eid)
    ev = _events(spark, rows)
    cities = spark.createDataFrame([("A", 0.0, 0.0, "Australia/Perth")], "city string, latitude double, longitude double, timezone string")
    out = marts.friend_recommendation(ev, TownIndex(cities), processed_at="2025-02-01 00:00:00")
    assert sorted((r[0], r[1]) for r in out.collect()) == [(1, 2), (2, 4)]
    assert marts.friend_recommendation(ev, TownIndex(cities), min_events=2).count() == 0


def test_salted_member_pairs_equal_naive(spark):
    members = spark.createDataFrame(
        [(c, u) for c in range(4) for u in range(c * 7, c * 7 + 40)] + [(9, 1), (9, 2)], "channel_id long, user_id long"
    )
    salted = social.member_pairs(members, bucket_members=9)
    a, b = members.alias("a"), members.alias("b")
    naive = (
        a.join(b, (F.col("a.channel_id") == F.col("b.channel_id")) & (F.col("a.user_id") < F.col("b.user_id")))
        .groupBy(F.col("a.user_id").alias("user_left"), F.col("b.user_id").alias("user_right"))
        .agg(F.count("*").alias("shared_channels"))
    )
    assert salted.exceptAll(naive).count() == 0 and naive.exceptAll(salted).count() == 0


def test_pairs_are_merged_and_compared_with_contacts_where_they_meet(spark):
    members = spark.createDataFrame(
        [(c, u, u % 3 > 0) for c in range(3) for u in range(c * 5, c * 5 + 30)], "channel_id long, user_id long, located boolean"
    )
    contacts = spark.createDataFrame([(u, u + 7) for u in range(0, 60, 2)], "user_left long, user_right long")
    pairs = social.member_pairs(members, bucket_members=9, contacts=contacts, both="located")
    want = {
        (a, b, n, a % 2 == 0 and b == a + 7, a % 3 > 0 and b % 3 > 0)
        for a in range(40) for b in range(a + 1, 40)
        if (n := sum(c * 5 <= a and b < c * 5 + 30 for c in range(3)))
    }
    rows = [tuple(r) for r in pairs.collect()]
    assert set(rows) == want and len(rows) == len(want)
    # Once pairs are made they stay in their task: nothing is shuffled after the lists are unfolded.
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def test_crowded_groups_are_dealt_to_many_tasks_before_they_meet(spark):
    # One channel and one place hold nearly everybody.
    users = spark.range(600).withColumnRenamed("id", "user_id")
    members = users.select(F.when(F.col("user_id") < 570, 1).otherwise(F.col("user_id")).alias("channel_id"), "user_id")
    places = users.select("user_id", F.when(F.col("user_id") < 570, 0.0).otherwise(F.col("user_id") / 10).alias("latitude"), F.lit(0.0).alias("longitude"))
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for pairs in (social.channel_meetings(members, 20), pairs_within_radius(places, 1.0, bucket_points=20)):
            # Rows keep the task that they met in: no task has most of them.
            sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 570 * 569 // 2 and max(sizes) < sum(sizes) / 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
