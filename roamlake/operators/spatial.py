"""Spatial operators: nearest town, the coded town box join, as-of position fill
and the search for user pairs within a radius.

Nearest town
    Brute force costs events x towns haversines.  Instead a grid over the towns'
    bounding area (with a margin) lists, per cell, every town that can be the
    nearest one to some point of the cell: with c the cell centre and r the
    largest distance from c to the cell's corners, a town T qualifies when
    d(T, c) <= min_T' d(T', c) + 2r (triangle inequality).  An event then
    measures only its cell's few candidates.  A second, coarse grid covers the
    rest of the globe.  The answer is exact, ties go to the lower town name.
    The grids have a fixed maximum number of cells, so the index is small for
    any usual number of towns and is broadcast; its size is checked before
    broadcasting, and a salted, shuffled join is used beyond it.

Pairs within a radius
    Positions become 3-D points on the sphere, floored into cubes whose side is
    the radius.  A chord is never longer than its arc, so two users within the
    radius lie in the same or adjacent cubes.  Points visit the cubes next to
    theirs, meet the points there, and are filtered by the exact haversine
    distance.  Where a cube is crowded, its points and its visitors fall into
    buckets of bounded size before they meet, and each join key pairs one bucket
    with one bucket, however crowded a place is.
    Poles and the antimeridian need no special case.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.functions.geo import EARTH_RADIUS_KM, arc_km, haversine_km, haversine_term, is_located, within_box
from roamlake.operators.sequence import (
    DEFAULT_BLOCK_ROWS,
    MAX_BROADCAST_KEYS,
    broadcast_if_few,
    carry_forward,
)

# Upper bound on cells of the fine grid of the nearest-town index.
MAX_INDEX_CELLS = 20_000
# Degrees added around the towns' bounding box before gridding it.
INDEX_MARGIN_DEG = 2.0
# Side of the cells that cover the globe outside the fine grid; a divisor of 180.
GLOBE_CELL_DEG = 5
# Points of a cube that meet others under one key of the radius search.
BUCKET_POINTS = 1_000
# Cells and towns that a task measures against each other at once.
CELLS_AT_ONCE, TOWNS_AT_ONCE = 500, 4_000
# Largest index (cells x candidates) that is broadcast to the event scan.
MAX_BROADCAST_CANDIDATES = 2_000_000
# Tasks that the events of one cell are dealt to when the index is not broadcast.
CELL_SALT = 16


def clean_towns(cities: DataFrame) -> DataFrame:
    """Towns usable for assignment: name, located centre and zone."""
    return cities.filter(is_located("latitude", "longitude") & F.col("city").isNotNull()).select(
        "city", "latitude", "longitude", "timezone"
    )


def _town_struct() -> Column:
    return F.struct(
        F.col("city").alias("city"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
        F.col("timezone").alias("timezone"),
    )


class TownIndex:
    """Grid of candidate towns for nearest-town lookups; see the module notes."""

    def __init__(
        self,
        cities: DataFrame,
        max_cells: int = MAX_INDEX_CELLS,
        max_broadcast: int = MAX_BROADCAST_CANDIDATES,
    ):
        self.towns = clean_towns(cities).distinct()
        self.max_broadcast = max_broadcast
        self.grid = None
        self._index = None
        self._count = None
        stats = self.towns.agg(
            F.count("*").alias("n"),
            F.min("latitude").alias("lat0"),
            F.max("latitude").alias("lat1"),
            F.min("longitude").alias("lon0"),
            F.max("longitude").alias("lon1"),
        ).first()
        self.n_towns = stats["n"]
        if self.n_towns == 0:
            return
        lat0 = max(-90.0, stats["lat0"] - INDEX_MARGIN_DEG)
        lat1 = min(90.0, stats["lat1"] + INDEX_MARGIN_DEG)
        lon0 = max(-180.0, stats["lon0"] - INDEX_MARGIN_DEG)
        lon1 = min(180.0, stats["lon1"] + INDEX_MARGIN_DEG)
        res = max(0.05, math.sqrt((lat1 - lat0) * (lon1 - lon0) / max_cells))
        nlat = max(1, math.ceil((lat1 - lat0) / res))
        nlon = max(1, math.ceil((lon1 - lon0) / res))
        self.grid = (lat0, lon0, res, nlat, nlon)

    def cell_of(self, lat="latitude", lon="longitude") -> Column:
        """Cell of a point, in the fine grid or else in the coarse one; NULL when not located."""
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        lat0, lon0, res, nlat, nlon = self.grid
        i = F.floor((lat - F.lit(lat0)) / F.lit(res))
        j = F.floor((lon - F.lit(lon0)) / F.lit(res))
        inside = (i >= 0) & (i < nlat) & (j >= 0) & (j < nlon)
        # A latitude beyond a pole goes on down the opposite meridian.
        north = F.degrees(F.asin(F.sin(F.radians(lat)))) + 90
        east = F.pmod(lon + F.when(F.cos(F.radians(lat)) < 0, 360.0).otherwise(180.0), F.lit(360.0))
        rows, columns = 180 // GLOBE_CELL_DEG, 360 // GLOBE_CELL_DEG
        gi = F.least(F.floor(north / GLOBE_CELL_DEG), F.lit(rows - 1))
        gj = F.least(F.floor(east / GLOBE_CELL_DEG), F.lit(columns - 1))
        cell = F.when(inside, i * nlon + j).otherwise(nlat * nlon + gi * columns + gj)
        return F.when(is_located(lat, lon), cell.cast("long"))

    def index(self, spark: SparkSession) -> DataFrame:
        """(cell, candidates) for every cell of both grids.

        Towns are packed into chunks, and every chunk meets every block of
        cells in a task of its own, so that a task holds a bounded number of
        both.  A chunk leaves the towns that its own nearest one does not rule
        out; the nearest of all chunks then decides.
        """
        if self._index is not None:
            return self._index
        _, _, _, nlat, nlon = self.grid
        cells = nlat * nlon + (180 // GLOBE_CELL_DEG) * (360 // GLOBE_CELL_DEG)
        chunk = F.pmod(F.xxhash64("city", "latitude", "longitude"), F.lit(math.ceil(self.n_towns / TOWNS_AT_ONCE)))
        blocks = F.sequence(*[F.lit(x).cast("long") for x in (0, cells - 1, CELLS_AT_ONCE)])
        measured = (
            self.towns.groupBy(chunk.alias("chunk"))
            .agg(F.collect_list(_town_struct()).alias("towns"))
            .select("towns", F.explode(blocks).alias("first"))
            .repartition(min(64, math.ceil(cells / CELLS_AT_ONCE)), "first", F.size("towns"))
            .mapInArrow(
                _cell_candidates(self.grid, cells),
                "cell long, reach double, candidates array<struct<city:string,latitude:double,"
                "longitude:double,timezone:string,km:double>>",
            )
        )
        merged = measured.groupBy("cell").agg(
            F.first("reach").alias("reach"), F.flatten(F.collect_list("candidates")).alias("candidates")
        )
        merged = merged.withColumn("least", F.array_min(F.col("candidates.km")))
        # Margin against rounding in the bound: a millionth relative plus a metre.
        bound = (F.col("least") + F.col("reach")) * (1 + 1e-6) + 1e-3
        near = F.filter("candidates", lambda t: t["km"] <= bound)
        self._index = merged.select("cell", F.transform(near, lambda t: t.dropFields("km")).alias("candidates")).persist()
        return self._index

    def nearest(self, df: DataFrame, lat="latitude", lon="longitude", prefix: str = "") -> DataFrame:
        """Add ``<prefix>city``, ``<prefix>distance_km`` and ``<prefix>city_timezone``.

        Unlocated rows, and all rows where there are no towns, get NULLs; the
        row count never changes.
        """
        names = [f"{prefix}city", f"{prefix}distance_km", f"{prefix}city_timezone"]
        if self.grid is None:
            kinds = ("string", "double", "string")
            return df.withColumns({n: F.lit(None).cast(kind) for n, kind in zip(names, kinds, strict=True)})
        latc = F.col(lat) if isinstance(lat, str) else lat
        lonc = F.col(lon) if isinstance(lon, str) else lon
        index = self.index(df.sparkSession)
        tmp = df.withColumn("_cell", self.cell_of(latc, lonc))
        if self.candidate_count(df.sparkSession) <= self.max_broadcast:
            joined = tmp.join(F.broadcast(index), tmp["_cell"] == index["cell"], "left")
        else:
            # A busy cell is dealt to several tasks, and unlocated rows, which match nothing, to all.
            turn = F.xxhash64(*[c for c, kind in df.dtypes if "<" not in kind])
            tmp = tmp.withColumns(
                {"_key": F.coalesce("_cell", -1 - F.pmod(turn, F.lit(1 << 20))), "_turn": F.pmod(turn, F.lit(CELL_SALT))}
            )
            index = index.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(CELL_SALT - 1))))
            joined = tmp.join(index, (tmp["_key"] == index["cell"]) & (tmp["_turn"] == index["_salt"]), "left")
        # The haversine term is needed several times for a distance, so it is computed in a step of its own.
        terms = F.transform(
            "candidates",
            lambda t: F.struct(
                F.least(haversine_term(latc, lonc, t["latitude"], t["longitude"]), F.lit(1.0)).alias("term"),
                t["city"].alias("city"),
                t["timezone"].alias("tz"),
            ),
        )
        best = F.array_min(
            F.transform(terms, lambda t: F.struct(arc_km(t["term"]).alias("d"), t["city"].alias("city"), t["tz"].alias("tz")))
        )
        joined = joined.withColumn("_best", F.when(F.col("_cell").isNotNull(), best))
        found = {n: F.col(f"_best.{part}") for n, part in zip(names, ("city", "d", "tz"), strict=True)}
        return joined.withColumns(found).drop("_cell", "_key", "_turn", "_salt", "cell", "candidates", "_best")

    def candidate_count(self, spark: SparkSession) -> int:
        if self._count is None:
            self._count = self.index(spark).agg(F.sum(F.size("candidates") + 1)).first()[0] or 0
        return self._count


def reassigned(points: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Located rows of ``points`` whose nearest town differs between two town tables, by id or by
    name: with old_city_id, old_city, new_city_id and new_city.

    Both tables are indexed on one grid.  Where a cell has the same candidates in both, no point
    of it can change its town, so only points of the other cells are measured, once for each table.
    """
    # The index carries a third value besides name and place; here it is the town's id, padded so
    # that ids of equally near towns of one name compare as numbers.
    tables = [t.withColumn("timezone", F.lpad(F.col("city_id").cast("string"), 20, "0")) for t in (before, after)]
    old, new = (TownIndex(t) for t in tables)
    if old.grid is None or new.grid is None:
        touched = points.filter(is_located("latitude", "longitude"))
    else:
        new.grid = old.grid
        spark = points.sparkSession
        one, two = (i.index(spark).select("cell", F.array_sort("candidates").alias(c)) for i, c in ((old, "a"), (new, "b")))
        cells = one.join(two, "cell").filter(F.col("a") != F.col("b")).select("cell")
        # At most all cells of the two grids, about 20,000.
        touched = points.withColumn("cell", old.cell_of()).join(F.broadcast(cells), "cell", "left_semi").drop("cell")
    both = new.nearest(old.nearest(touched, prefix="old_"), prefix="new_")
    for side in ("old", "new"):
        both = both.withColumn(f"{side}_city_id", F.col(f"{side}_city_timezone").cast("long"))
    same = F.col("old_city_id").eqNullSafe(F.col("new_city_id")) & F.col("old_city").eqNullSafe(F.col("new_city"))
    return both.filter(~same).drop("old_distance_km", "new_distance_km", "old_city_timezone", "new_city_timezone")


def _cell_candidates(grid: tuple, cells: int):
    """A mapInArrow function: (towns, first cell of a block) -> candidate towns per cell."""

    radius, at_once, globe_side = EARTH_RADIUS_KM, CELLS_AT_ONCE, GLOBE_CELL_DEG
    lat0, lon0, res, nlat, nlon = grid

    # Self-contained (nothing imported from this package), so that tasks can
    # run it without the package installed on the executors.
    def build(batches):
        import numpy as np
        import pyarrow as pa

        def km(lat1, lon1, lat2, lon2):
            p1, p2 = np.radians(lat1), np.radians(lat2)
            a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(
                (np.radians(lon2) - np.radians(lon1)) / 2
            ) ** 2
            a = np.clip(a, 0.0, 1.0)
            return 2 * radius * np.arctan2(np.sqrt(a), np.sqrt(1 - a))

        for batch in batches:
            for towns, first in zip(batch.column("towns"), batch.column("first").to_pylist(), strict=True):
                towns = towns.values
                cell = np.arange(first, min(first + at_once, cells))
                fine, rest = cell < nlat * nlon, cell - nlat * nlon
                side = np.where(fine, res, globe_side)
                south = np.where(fine, lat0 + cell // nlon * res, rest // (360 // globe_side) * globe_side - 90)
                west = np.where(fine, lon0 + cell % nlon * res, rest % (360 // globe_side) * globe_side - 180)
                lat, lon = south + side / 2, west + side / 2
                r = np.maximum(
                    km(lat, lon, south, west), km(lat, lon, np.minimum(south + side, 90.0), west)
                )
                d = km(
                    lat[:, None], lon[:, None], towns.field("latitude").to_numpy(), towns.field("longitude").to_numpy()
                )
                keep = d <= ((d.min(axis=1) + 2 * r) * (1 + 1e-6) + 1e-3)[:, None]
                ends = np.concatenate(([0], np.cumsum(keep.sum(axis=1)))).astype(np.int32)
                kept = towns.take(pa.array(np.nonzero(keep)[1]))
                kept = pa.StructArray.from_arrays(
                    [*kept.flatten(), pa.array(d[keep])], ["city", "latitude", "longitude", "timezone", "km"]
                )
                yield pa.record_batch(
                    {
                        "cell": pa.array(cell),
                        "reach": pa.array(2 * r),
                        "candidates": pa.ListArray.from_arrays(pa.array(ends), kept),
                    }
                )

    return build


def box_cells(lat: Column, lon: Column, deg: float):
    return F.floor(lat / F.lit(deg)).cast("long"), F.floor(lon / F.lit(deg)).cast("long")


def box_matches(events: DataFrame, cities: DataFrame, deg: float = 0.01) -> DataFrame:
    """The coded range join: each event with every town whose centre is strictly
    within ``deg`` degrees in both latitude and longitude, or one row with NULL town.

    The town side is exploded to the 5 x 5 grid cells of side ``deg`` around it
    and equi-joined with the event's own cell, so no event is compared with
    distant towns.  Adds ``city``, ``city_latitude``, ``city_longitude``,
    ``city_timezone``.
    """
    towns = clean_towns(cities)
    ci, cj = box_cells(F.col("latitude"), F.col("longitude"), deg)
    offs = F.array(*[F.lit(k) for k in (-2, -1, 0, 1, 2)])
    town_cells = (
        towns.select(
            F.col("city"),
            F.col("latitude").alias("city_latitude"),
            F.col("longitude").alias("city_longitude"),
            F.col("timezone").alias("city_timezone"),
            ci.alias("_ci"),
            cj.alias("_cj"),
        )
        .withColumn("_di", F.explode(offs))
        .withColumn("_dj", F.explode(offs))
        .select(
            "city",
            "city_latitude",
            "city_longitude",
            "city_timezone",
            (F.col("_ci") + F.col("_di")).alias("_bi"),
            (F.col("_cj") + F.col("_dj")).alias("_bj"),
        )
    )
    located = is_located("latitude", "longitude")
    ev = events.withColumn("_bi", F.when(located, ci)).withColumn("_bj", F.when(located, cj))
    cond = (
        (ev["_bi"] == town_cells["_bi"])
        & (ev["_bj"] == town_cells["_bj"])
        & within_box(ev["latitude"], ev["longitude"], town_cells["city_latitude"], town_cells["city_longitude"], deg)
    )
    # Whether the town side is small enough to broadcast is left to Spark, which knows its size.
    return ev.join(town_cells, cond, "left").drop(ev["_bi"]).drop(ev["_bj"]).drop(
        town_cells["_bi"]
    ).drop(town_cells["_bj"])


def unit_xyz(lat: Column, lon: Column):
    """Point on the sphere of radius 6371 km, in km."""
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def pairs_within_radius(
    positions: DataFrame,
    radius_km: float = 1.0,
    key: str = "user_id",
    lat: str = "latitude",
    lon: str = "longitude",
    probe: DataFrame | None = None,
    group: str | None = None,
    bucket_points: int = BUCKET_POINTS,
) -> DataFrame:
    """All unordered pairs (``user_left`` < ``user_right``) of rows of ``positions``
    at most ``radius_km`` apart by haversine distance, with ``distance_km``.

    ``positions`` holds one row per key, or per key and ``group`` if that column
    is named; then only rows of one group meet, and a pair is reported once
    however many groups it shares.  It is read several times, so it should be a
    written table.  See the module notes for the cubes and their buckets; the
    exact distance is the filter, so the result equals brute force.  With
    ``probe`` (a DataFrame of keys in column ``key``) only pairs with at least
    one probed key are searched, and the work follows the probe.
    """
    side = radius_km * (1 + 1e-9) + 1e-9
    axes = dict(zip("xyz", unit_xyz(F.col(lat), F.col(lon)), strict=True))
    cube = [F.floor(at / side).cast("long").alias(axis) for axis, at in axes.items()]
    located = positions.filter(is_located(lat, lon))
    if group:
        located = located.filter(F.col(group).isNotNull())
        cube.append(F.col(group).alias("group"))
    points = located.select(
        F.col(key).alias("_k"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), F.struct(*cube).alias("cube")
    )
    probed = points
    if probe is not None:
        probed = points.join(probe.select(F.col(key).alias("_k")).distinct(), "_k", "left_semi")

    # Two cubes meet from one side only, unless the probed points are one side.
    steps = [d for d in itertools.product((-1, 0, 1), repeat=3) if probe is not None or d >= (0, 0, 0)]
    moved = F.explode(F.array(*[
        F.struct(
            *[(F.col(f"cube.{axis}") + by).alias(axis) for axis, by in zip("xyz", d, strict=True)],
            *([F.col("cube.group")] if group else []),
        )
        for d in steps
    ]))
    # Points visit the cubes around them.  Only cubes with many points, or many visitors, are
    # listed, with the number of buckets of each; in all others everybody meets under one key.
    crowded = points.groupBy("cube").agg(F.ceil(F.count("*") / bucket_points).alias("n")).filter("n > 1")
    sizes = (
        crowded.select(F.col("cube").alias("place"), F.col("n").alias("own"), F.lit(0).alias("visiting"))
        .unionByName(crowded.select(moved.alias("place"), F.lit(1).alias("own"), F.col("n").alias("visiting")))
        .groupBy("place").agg(F.max("own").alias("own"), F.greatest(F.sum("visiting"), F.lit(1)).alias("visiting"))
    )
    sizes = broadcast_if_few(sizes, MAX_BROADCAST_KEYS)

    def bucket(n: str) -> Column:
        return F.pmod(F.xxhash64("_k"), F.coalesce(n, F.lit(1)))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(n, F.lit(1)) - 1))

    one = probed.select("*", moved.alias("place")).join(sizes, "place", "left").select(
        F.col("_k").alias("a"), F.col("_lat").alias("a_lat"), F.col("_lon").alias("a_lon"),
        (F.col("cube") == F.col("place")).alias("at_home"), "place", bucket("visiting").alias("i"), every("own").alias("j"),
    )
    two = points.withColumnRenamed("cube", "place").join(sizes, "place", "left").select(
        F.col("_k").alias("b"), F.col("_lat").alias("b_lat"), F.col("_lon").alias("b_lon"),
        "place", every("visiting").alias("i"), bucket("own").alias("j"),
    )
    once = (F.col("a") < F.col("b")) | (~F.col("at_home") & (F.col("a") != F.col("b")))
    pairs = (
        one.join(two, ["place", "i", "j"])
        .filter(F.col("a") != F.col("b") if probe is not None else once)
        .withColumn("distance_km", haversine_km("a_lat", "a_lon", "b_lat", "b_lon"))
        .filter(F.col("distance_km") <= F.lit(radius_km))
        .select(F.least("a", "b").alias("user_left"), F.greatest("a", "b").alias("user_right"), "distance_km")
    )
    # Two probed keys find each other from both ends, and a pair can share several groups.
    return pairs.dropDuplicates(["user_left", "user_right"]) if group or probe is not None else pairs


def overlapping_boxes(cities: DataFrame, deg: float = 0.02) -> DataFrame:
    """Unordered pairs of towns whose centres differ by strictly less than
    ``deg`` in latitude and in longitude, as (city_left, city_right, distance_km)
    with city_left the lower name.  Towns meet only within neighbouring cells."""
    towns = clean_towns(cities).select(
        F.col("city").alias("_p_city"), F.col("latitude").alias("_p_lat"), F.col("longitude").alias("_p_lon")
    )
    m = box_matches(
        towns.withColumnsRenamed({"_p_lat": "latitude", "_p_lon": "longitude"}), cities, deg
    )
    m = m.filter(F.col("city").isNotNull() & (F.col("_p_city") < F.col("city")))
    return m.select(
        F.col("_p_city").alias("city_left"),
        F.col("city").alias("city_right"),
        haversine_km("latitude", "longitude", "city_latitude", "city_longitude").alias("distance_km"),
    )


def fill_positions(events: DataFrame, block_rows: int | None = None) -> DataFrame:
    """As-of fill of positions along each user's (time_utc, event_id) order.

    A located event keeps its position (``filled`` false).  Any other event
    takes the latest located position at or before it, else the user's
    earliest located one (``filled`` true).  Users without any located event
    keep NULLs (``filled`` false).  The row count never changes.
    """
    pos = F.when(
        is_located("latitude", "longitude"),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
    )
    df = events.withColumn("_pos", pos)
    df = carry_forward(df, "_pos", "user_id", "time_utc", "event_id", block_rows or DEFAULT_BLOCK_ROWS)
    chosen = F.coalesce("_pos", "_pos_before", "_pos_first")
    return (
        df.withColumns(
            {
                "filled": F.col("_pos").isNull() & chosen.isNotNull(),
                "latitude": F.when(F.col("_pos").isNotNull(), F.col("latitude")).otherwise(chosen["lat"]),
                "longitude": F.when(F.col("_pos").isNotNull(), F.col("longitude")).otherwise(chosen["lon"]),
            }
        )
        .drop("_pos", "_pos_before", "_pos_first", "_pos_last")
    )
