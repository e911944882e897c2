"""Ordered per-key sequences without putting a whole key into one task.

A user's events ordered by (time, event id) drive moves, stays and the as-of
position fill.  A plain ``Window.partitionBy(user)`` sends every event of a
user to one task, and one broadcast account can hold a large share of all
rows.  Here each key's timeline is cut into consecutive time blocks of at most
about ``block_rows`` rows (sized from the key's row count and time span), the
ordered work runs per (key, block), and a small per-block summary carries the
state from one block to the next: the previous row, a running count, the last
non-NULL value.  Keys with fewer rows than ``block_rows`` have a single block,
and where all keys are that small, a plain window does the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per (key, time block) aimed at; a task sorts about this many rows per block.
DEFAULT_BLOCK_ROWS = 1_000_000
# Largest number of busy keys that is broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def busy_keys(df: DataFrame, key: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame | None:
    """The keys with more than ``block_rows`` rows, None if there are none.

    Counts the rows at once, so ``df`` should be a written table.  The keys found,
    at most one for every ``block_rows`` rows, are kept, as several steps ask for them.
    """
    busy = df.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > block_rows).select(key).persist()
    if busy.count():
        return busy
    busy.unpersist()
    return None


def broadcast_if_few(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_blocks(
    df: DataFrame, key: str, ts: str, block_rows: int = DEFAULT_BLOCK_ROWS, busy: DataFrame | None = None
) -> DataFrame:
    """Add ``_blk``: a time block number, increasing with ``ts`` within each key.

    Keys with at most ``block_rows`` rows keep block 0.  Only the rows of the
    others, ``busy`` (looked up if not given), are counted by the hour, and a new
    block starts with the first hour after every ``block_rows`` rows, so bursts
    and far-off dates do not fill one block.  The starts, about one for every
    ``block_rows`` rows, are broadcast if they are few, so rows are not shuffled
    by key just to number blocks.  Rows of one hour share a block, so ordering
    within blocks by (ts, tie-breaker) and then by block gives the key's full order.
    """
    busy = busy_keys(df, key, block_rows) if busy is None else busy
    if busy is None:
        return df.withColumn("_blk", F.lit(0).cast("long"))
    hour = F.floor(epoch_micros(ts) / 3_600_000_000)
    hourly = df.join(broadcast_if_few(busy, MAX_BROADCAST_KEYS), key, "left_semi")
    hourly = hourly.groupBy(key, hour.alias("_hour")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        hourly.withColumn("_b", F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / block_rows))
        .groupBy(key, "_b").agg(F.min("_hour").alias("_hour"))
        .groupBy(key).agg(F.collect_list("_hour").alias("_starts"))
        .persist()
    )
    out = df.join(broadcast_if_few(starts, MAX_BROADCAST_KEYS), key, "left")
    passed = F.size(F.filter("_starts", lambda start: start <= hour)) - 1
    return out.withColumn("_blk", F.when(F.col("_starts").isNull(), 0).otherwise(passed).cast("long")).drop("_starts")


def runs(
    df: DataFrame,
    key: str = "user_id",
    ts: str = "time_utc",
    tie: str = "event_id",
    attr: str = "city",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Gaps and islands over each key's ordered rows.

    Adds ``prev_<attr>`` and ``prev_<ts>`` (the preceding row's values, NULL on a
    key's first row), ``run_start`` (true where ``attr`` differs from the
    preceding row, and on the first row), ``run_no`` (1, 2, ... per key) and
    ``repeated`` (true where the preceding row has the same ``ts`` and ``tie``).
    ``attr`` must not be NULL.
    """
    prev_attr, prev_ts = f"prev_{attr}", f"prev_{ts}"

    def repeated(w) -> Column:
        # Rows of one time share a block, so this holds within blocks too.
        return F.coalesce((F.lag(ts).over(w) == F.col(ts)) & (F.lag(tie).over(w) == F.col(tie)), F.lit(False))

    busy = busy_keys(df, key, block_rows)
    if busy is None:
        w = Window.partitionBy(key).orderBy(ts, tie)
        out = df.withColumns({prev_attr: F.lag(attr).over(w), prev_ts: F.lag(ts).over(w), "repeated": repeated(w)})
        out = out.withColumn("run_start", F.col(prev_attr).isNull() | (F.col(prev_attr) != F.col(attr)))
        begun = F.count_if("run_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
        return out.withColumn("run_no", begun.cast("int"))
    blocks = with_blocks(df, key, ts, block_rows, busy)
    w = Window.partitionBy(key, "_blk").orderBy(ts, tie)

    def within_blocks(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_rn", F.row_number().over(w))
            .withColumn("_lag_a", F.lag(attr).over(w))
            .withColumn("_lag_t", F.lag(ts).over(w))
            .withColumn("repeated", repeated(w))
            .withColumn(
                "_chg",
                F.when((F.col("_rn") > 1) & (F.col(attr) != F.col("_lag_a")), 1).otherwise(0),
            )
            .withColumn("_cum", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        )

    # Only busy keys have more than one block, so only their rows are summed up.
    theirs = within_blocks(blocks.join(broadcast_if_few(busy, MAX_BROADCAST_KEYS), key, "left_semi"))
    order = F.struct(F.col(ts), F.col(tie))
    summary = theirs.groupBy(key, "_blk").agg(
        F.min_by(F.col(attr), order).alias("_first_a"),
        F.max_by(F.struct(F.col(attr).alias("a"), F.col(ts).alias("t")), order).alias("_last"),
        F.sum("_chg").alias("_inner"),
    )
    ws = Window.partitionBy(key).orderBy("_blk")
    summary = (
        summary.withColumn("_prev", F.lag("_last").over(ws))
        .withColumn(
            "_first_chg",
            F.when(F.col("_prev").isNull() | (F.col("_prev.a") != F.col("_first_a")), 1).otherwise(0),
        )
        .withColumn(
            "_off",
            F.coalesce(
                F.sum(F.col("_first_chg") + F.col("_inner")).over(
                    ws.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(key, "_blk", "_prev", "_first_chg", "_off")
    )
    j = within_blocks(blocks).join(summary, [key, "_blk"], "left")
    first = F.col("_rn") == 1
    begun = F.coalesce(F.col("_off") + F.col("_first_chg"), F.lit(1))
    out = j.withColumns(
        {
            prev_attr: F.when(first, F.col("_prev.a")).otherwise(F.col("_lag_a")),
            prev_ts: F.when(first, F.col("_prev.t")).otherwise(F.col("_lag_t")),
            "run_no": (begun + F.col("_cum")).cast("int"),
        }
    )
    out = out.withColumn(
        "run_start", F.col(prev_attr).isNull() | (F.col(prev_attr) != F.col(attr))
    )
    return out.drop("_blk", "_rn", "_lag_a", "_lag_t", "_chg", "_cum", "_prev", "_first_chg", "_off")


def with_previous(
    df: DataFrame,
    columns: list[str],
    key: str = "user_id",
    ts: str = "time_utc",
    tie: str = "event_id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` of the key's preceding row; NULL on its first row."""
    row = F.struct(*columns)
    busy = busy_keys(df, key, block_rows)
    if busy is None:
        return df.withColumn("previous", F.lag(row).over(Window.partitionBy(key).orderBy(ts, tie)))
    b = with_blocks(df, key, ts, block_rows, busy)
    b = b.withColumn("_lag", F.lag(row).over(Window.partitionBy(key, "_blk").orderBy(ts, tie)))
    ends = b.groupBy(key, "_blk").agg(F.max_by(row, F.struct(ts, tie)).alias("_end"))
    block_before = F.lag("_end").over(Window.partitionBy(key).orderBy("_blk"))
    ends = ends.select(key, "_blk", block_before.alias("_end"))
    return b.join(ends, [key, "_blk"]).withColumn("previous", F.coalesce("_lag", "_end")).drop("_blk", "_lag", "_end")


def carry_forward(
    df: DataFrame,
    value: str,
    key: str = "user_id",
    ts: str = "time_utc",
    tie: str = "event_id",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """As-of fill of a nullable column along each key's order.

    Adds ``<value>_before``: the last non-NULL ``value`` at or before the row,
    ``<value>_first``: the key's first non-NULL ``value`` (which is the
    earliest later one whenever nothing came before), and ``<value>_last``, the
    key's last one.
    """
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    busy = busy_keys(df, key, block_rows)
    if busy is None:
        w = Window.partitionBy(key).orderBy(ts, tie)
        return df.withColumns(
            {
                f"{value}_before": F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                f"{value}_first": F.first(value, ignorenulls=True).over(w.rowsBetween(*whole)),
                f"{value}_last": F.last(value, ignorenulls=True).over(w.rowsBetween(*whole)),
            }
        )
    b = with_blocks(df, key, ts, block_rows, busy)
    w = Window.partitionBy(key, "_blk").orderBy(ts, tie)
    b = b.withColumn(
        "_carry", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    order = F.when(F.col(value).isNotNull(), F.struct(F.col(ts), F.col(tie)))
    summary = b.groupBy(key, "_blk").agg(
        F.max_by(F.col(value), order).alias("_blast"),
        F.min_by(F.col(value), order).alias("_bfirst"),
    )
    ws = Window.partitionBy(key).orderBy("_blk")
    summary = summary.select(
        key,
        "_blk",
        F.last("_blast", ignorenulls=True)
        .over(ws.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"),
        F.first("_bfirst", ignorenulls=True).over(ws.rowsBetween(*whole)).alias("_kfirst"),
        F.last("_blast", ignorenulls=True).over(ws.rowsBetween(*whole)).alias("_klast"),
    )
    j = b.join(summary, [key, "_blk"])
    return j.withColumns(
        {
            f"{value}_before": F.coalesce(F.col("_carry"), F.col("_prior")),
            f"{value}_first": F.col("_kfirst"),
            f"{value}_last": F.col("_klast"),
        }
    ).drop("_blk", "_carry", "_prior", "_kfirst", "_klast")
