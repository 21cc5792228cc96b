"""Spatial joins on (lat, lng) points: nearest fixed station, radius search over POIs by grid
cells, hotspots, district centres and the exact out-of-fold k-nearest-neighbour price surface.

Range searches never compare every pair: points are bucketed into grid cells at least as
wide as the search radius, a query is expanded to its 3 x 3 block of cells, and the join is
an equi-join on the cell id followed by the exact distance predicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.session import materialise

METRES_PER_DEGREE_LAT = 111_194.9  # great-circle metres per degree on the 6371 km sphere
MAX_INLINE_STATIONS = 256


def nearest_of_fixed(points: DataFrame, sites: list[dict], lat: str = "lat", lng: str = "lng",
                     radius: float = X.EARTH_RADIUS_M) -> Column:
    """Struct (dist, name, lines) of the nearest of a small fixed site list (ties: name order).

    The sites are inlined as literals, so this is a projection inside whole-stage codegen and
    needs no join at all; the list must stay small (a fixed dimension).
    """
    if len(sites) > MAX_INLINE_STATIONS:
        raise ValueError("site list too large to inline; use radius_candidates")
    cands = [F.struct(X.haversine(lat, lng, F.lit(s["lat"]), F.lit(s["lng"]), radius).alias("dist"),
                      F.lit(s["name"]).alias("name"), F.lit(s["lines"]).cast("int").alias("lines"))
             for s in sites]
    return F.array_min(F.array(*cands))


def cell_widths(radius_m: float, max_abs_lat: float) -> tuple[float, float]:
    """Cell height and width in degrees so that one cell spans at least ``radius_m`` everywhere
    up to ``max_abs_lat`` (longitude degrees shrink with cos(lat))."""
    dlat = radius_m / METRES_PER_DEGREE_LAT
    c = math.cos(math.radians(min(abs(max_abs_lat), 89.0)))
    return dlat * 1.0001, dlat / c * 1.0001


def with_cell(df: DataFrame, dlat: float, dlng: float, lat: str = "lat", lng: str = "lng") -> DataFrame:
    return (df.withColumn("_cy", F.floor(F.col(lat) / dlat).cast("long"))
              .withColumn("_cx", F.floor(F.col(lng) / dlng).cast("long")))


def with_block(df: DataFrame, dlat: float, dlng: float, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Each row repeated for the 9 cells of its 3 x 3 block."""
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    return (with_cell(df, dlat, dlng, lat, lng)
            .select("*", F.explode(offsets).alias("_o"))
            .withColumn("_cy", F.col("_cy") + F.col("_o.dy"))
            .withColumn("_cx", F.col("_cx") + F.col("_o.dx"))
            .drop("_o"))


def max_abs_lat(*frames: DataFrame, lat: str = "lat") -> float:
    vals = [f.agg(F.max(F.abs(F.col(lat))).alias("m")).first()["m"] for f in frames]
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else 0.0


def radius_candidates(points: DataFrame, sites: DataFrame, radius_m: float, point_key: str = "address_key",
                      site_cols: list[str] | None = None) -> DataFrame:
    """All (point, site) pairs within ``radius_m`` metres (haversine, 6371000 m), with ``dist``.

    Points carry ``point_key, lat, lng``; sites carry ``lat, lng`` and ``site_cols``.
    """
    site_cols = site_cols or [c for c in sites.columns if c not in ("lat", "lng")]
    dlat, dlng = cell_widths(radius_m, max_abs_lat(points, sites))
    q = with_block(points.select(point_key, "lat", "lng"), dlat, dlng)
    s = with_cell(sites.select(*site_cols, F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
                  dlat, dlng, "s_lat", "s_lng")
    pairs = q.join(s, ["_cy", "_cx"], "inner")
    pairs = pairs.withColumn("dist", X.haversine("lat", "lng", "s_lat", "s_lng", X.EARTH_RADIUS_M))
    return pairs.filter(F.col("dist") <= radius_m).drop("_cy", "_cx", "s_lat", "s_lng")


def nearest_within(points: DataFrame, sites: DataFrame, radius_m: float, site_key: str,
                   point_key: str = "address_key", site_cols: list[str] | None = None) -> DataFrame:
    """Per point: the nearest site within the radius (ties: smaller ``site_key``), nulls if none."""
    site_cols = site_cols or [c for c in sites.columns if c not in ("lat", "lng")]
    cand = radius_candidates(points, sites, radius_m, point_key, site_cols)
    others = [c for c in site_cols if c != site_key]
    best = cand.groupBy(point_key).agg(F.min(F.struct("dist", site_key, *others)).alias("_b"))
    best = best.select(point_key, *[F.col(f"_b.{c}").alias(c) for c in [site_key, *others, "dist"]])
    return points.select(point_key).join(best, point_key, "left")


def count_within(points: DataFrame, sites: DataFrame, radius_m: float, site_key: str,
                 point_key: str = "address_key", name: str = "n") -> DataFrame:
    """Per point: the number of distinct sites within the radius (0 when none)."""
    cand = radius_candidates(points, sites, radius_m, point_key, [site_key])
    counts = cand.groupBy(point_key).agg(F.countDistinct(site_key).cast("int").alias(name))
    return (points.select(point_key).join(counts, point_key, "left")
                  .withColumn(name, F.coalesce(F.col(name), F.lit(0))))


LINES = "point string, n int"


def lines_at_nearest(points: DataFrame, stations: DataFrame, radius_m: float, point_key: str, name: str) -> DataFrame:
    """Per point with a station within the radius: the number of distinct ``label`` values at its nearest station.

    Stations carry ``poi_id, place_name, base, label, lat, lng``. Those within the radius whose name contains the
    nearest one's ``base`` (ties: smaller ``poi_id``) belong to it; the number is at least 1. Each cell compares
    its points with the stations around it, some hundred points at a time. Only the numbers leave the task, so
    crowded places cost time but neither memory nor a shuffle of pairs.
    """
    placed = [df.where("lat IS NOT NULL AND lng IS NOT NULL") for df in (points, stations)]
    dlat, dlng = cell_widths(radius_m, max_abs_lat(*placed))
    asked = with_cell(placed[0].select(F.col(point_key).alias("point"), "lat", "lng"), dlat, dlng)
    around = with_block(placed[1].select("poi_id", "place_name", "base", "label", "lat", "lng"), dlat, dlng)

    def count(asked: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or around.empty:
            return pd.DataFrame({"point": pd.Series(dtype=object), "n": pd.Series(dtype=int)})
        around = around.sort_values(["poi_id", "place_name"], na_position="first", ignore_index=True)
        labels, _ = pd.factorize(around["label"])
        names, base = ([text if isinstance(text, str) else None for text in around[c]] for c in ("place_name", "base"))
        y, x = np.radians(around["lat"].to_numpy()), np.radians(around["lng"].to_numpy())
        lat, lng = np.radians(asked["lat"].to_numpy()), np.radians(asked["lng"].to_numpy())
        lines = np.full(len(asked), -1)
        same_station: dict[int, np.ndarray] = {}
        for at in range(0, len(asked), 256):
            p, q = lat[at:at + 256, None], lng[at:at + 256, None]
            a = np.sin((y - p) / 2) ** 2 + np.cos(p) * np.cos(y) * np.sin((x - q) / 2) ** 2
            d = 2 * X.EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1, a)))
            first = d.argmin(axis=1)
            for row, station in enumerate(first):
                if not d[row, station] <= radius_m or names[station] is None:
                    continue
                if station not in same_station:
                    same_station[station] = np.flatnonzero([n is not None and base[station] in n for n in names])
                members = same_station[station]
                found = labels[members[d[row, members] <= radius_m]]
                lines[at + row] = max(1, len(np.unique(found[found >= 0])))
        points = pd.Series(asked["point"].to_numpy(object)[lines > 0], dtype=object)
        return pd.DataFrame({"point": points, "n": lines[lines > 0]})

    cell = ["_cy", "_cx"]
    # The rows are few bytes but much work, so they are spread by number, not by size.
    tasks = 4 * points.sparkSession.sparkContext.defaultParallelism
    asked, around = (df.repartition(tasks, *cell) for df in (asked, around))
    counts = asked.groupBy(*cell).cogroup(around.groupBy(*cell)).applyInPandas(count, LINES)
    return counts.select(F.col("point").alias(point_key), F.col("n").alias(name))


# ---- exact out-of-fold k nearest neighbours ------------------------------------------------


def _materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    return materialise(spark, df)


PART_POINTS = 1_000
ASKED = "lat double, lng double, fold int, knn_value double, radius double, parts array<int>"
NEAR = "lat double, lng double, fold int, d double, src_file string, item_pos int, target double"


def in_parts(spark: SparkSession, points: DataFrame, part_points: int) -> tuple[DataFrame, np.ndarray]:
    """Points dealt into rectangles of about ``part_points`` each, however crowded a place is: (the points with
    their ``part``, the corners of each part as rows of number, lat and lng minimum, lat and lng maximum).

    The map is cut into bands of latitude with equally many points, and each band into rectangles. Points at one
    place stay together. Only the corners come to the driver, some bytes for each part.
    """
    parts = max(1, -(-points.count() // part_points))
    bands = math.ceil(math.sqrt(parts))
    cuts = points.approxQuantile("lat", [i / bands for i in range(1, bands)], 0.1 / bands) if bands > 1 else []
    band = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c <= F.col("lat"))) if cuts else F.lit(0)
    placed = (points.withColumn("_band", band).repartitionByRange(parts, "_band", "lng", "lat")
              .withColumn("part", F.spark_partition_id()).drop("_band"))
    placed = _materialise(spark, placed)
    corners = placed.groupBy("part").agg(F.min("lat"), F.min("lng"), F.max("lat"), F.max("lng")).collect()
    return placed, np.array([tuple(c) for c in corners], dtype=float).reshape(-1, 5)


def nearest_points(lat: np.ndarray, lng: np.ndarray, fold: np.ndarray, sites: pd.DataFrame, k: int,
                   radius: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each point, the indexes and distances of its ``k`` nearest sites of other folds, within ``radius``.

    ``sites`` are sorted by key, so that of equally distant ones the first count.
    """
    s_lat, s_lng, s_fold = (sites[c].to_numpy() for c in ("lat", "lng", "fold"))
    for at in range(0, len(lat), 256):
        rows = slice(at, at + 256)
        d = np.sqrt((s_lat - lat[rows, None]) ** 2 + (s_lng - lng[rows, None]) ** 2)
        d[s_fold == fold[rows, None]] = np.inf
        limit = np.partition(d, k - 1, axis=1)[:, k - 1] if d.shape[1] > k else np.full(len(d), np.inf)
        if radius is not None:
            limit = np.minimum(limit, radius[rows])
        for row, most in zip(d, limit):
            near = np.flatnonzero((row <= most) & (row < np.inf))
            near = near[np.argsort(row[near], kind="stable")[:k]]
            yield near, row[near]


def within_reach(boxes: np.ndarray, lat: np.ndarray, lng: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Rectangles (number, lat and lng minimum, lat and lng maximum) that a point of this part may reach.

    The others are left out at once for all its points, so the work for a point doesn't grow with the map.
    """
    dy = np.maximum(np.maximum(boxes[:, 1] - lat.max(), lat.min() - boxes[:, 3]), 0)
    dx = np.maximum(np.maximum(boxes[:, 2] - lng.max(), lng.min() - boxes[:, 4]), 0)
    return boxes[np.sqrt(dy ** 2 + dx ** 2) <= radius.max() * (1 + 1e-12)]


def knn_surface(spark: SparkSession, pts: DataFrame, k: int = 15, target: str = "target", fold: str = "fold",
                part_points: int = PART_POINTS) -> DataFrame:
    """Exact k nearest neighbours in other folds, Euclidean on (lat, lng) degrees, ties by (src_file, item_pos).

    Returns one row per distinct (lat, lng, fold) with ``knn_value``: the inverse-distance weighted mean target
    of the k neighbours, or the plain mean of the zero-distance ones when any neighbour coincides with the point.

    Rows at the same coordinate and fold ask the same question, and only the k smallest keys among them can be
    chosen as neighbours. The points are dealt into rectangles with a bounded number of points. A point whose
    k-th neighbour in its own rectangle is closer than any other rectangle is settled there; the others are sent
    to each rectangle that their k-th neighbour's distance reaches.
    """
    by_key = ["src_file", "item_pos"]
    points = (pts.select(*by_key, "lat", "lng", F.col(fold).alias("fold"), F.col(target).alias("target"))
              .withColumn("_r", F.row_number().over(Window.partitionBy("lat", "lng", "fold").orderBy(*by_key)))
              .filter(F.col("_r") <= k).drop("_r"))
    placed, boxes = in_parts(spark, _materialise(spark, points), part_points)

    def mean_of(near: np.ndarray, d: np.ndarray, price: np.ndarray) -> float | None:
        if not len(near):
            return None
        zero = d == 0
        return float(price[near[zero]].mean()) if zero.any() else float((price[near] / d).sum() / (1 / d).sum())

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(by_key, ignore_index=True)
        own, price = rows["part"].iloc[0], rows["target"].to_numpy()
        asked = rows[["lat", "lng", "fold"]].drop_duplicates(ignore_index=True)
        lat, lng = asked["lat"].to_numpy(), asked["lng"].to_numpy()
        found = list(nearest_points(lat, lng, asked["fold"].to_numpy(), rows, k))
        radius = np.array([d[-1] if len(d) == k else np.inf for _, d in found])
        others = within_reach(boxes[boxes[:, 0] != own], lat, lng, radius)
        parts: list[list[int] | None] = []
        for y, x, r in zip(lat, lng, radius):
            dy = np.maximum(np.maximum(others[:, 1] - y, y - others[:, 3]), 0)
            dx = np.maximum(np.maximum(others[:, 2] - x, x - others[:, 4]), 0)
            reached = others[np.sqrt(dy ** 2 + dx ** 2) <= r * (1 + 1e-12), 0]
            parts.append([int(own), *reached.astype(int).tolist()] if len(reached) else None)
        return asked.assign(knn_value=[None if p else mean_of(*f, price) for p, f in zip(parts, found)], radius=radius, parts=parts)

    def search(sites: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        sites = sites.sort_values(by_key, ignore_index=True)
        found = list(nearest_points(*(asked[c].to_numpy() for c in ("lat", "lng", "fold")), sites, k, asked["radius"].to_numpy() * (1 + 1e-12)))
        rows = np.repeat(np.arange(len(asked)), [len(near) for near, _ in found])
        near = np.concatenate([np.zeros(0, int), *[n for n, _ in found]])
        return pd.concat([asked[["lat", "lng", "fold"]].iloc[rows].reset_index(drop=True),
                          pd.DataFrame({"d": np.concatenate([np.zeros(0), *[d for _, d in found]])}),
                          sites[[*by_key, "target"]].iloc[near].reset_index(drop=True)], axis=1)

    first = _materialise(spark, placed.groupBy("part").applyInPandas(settle, ASKED))
    open_ = first.where("parts IS NOT NULL").select("lat", "lng", "fold", "radius", F.explode("parts").alias("part"))
    near = placed.groupBy("part").cogroup(open_.groupBy("part")).applyInPandas(search, NEAR)
    point = ["lat", "lng", "fold"]
    rank = F.row_number().over(Window.partitionBy(*point).orderBy("d", *by_key))
    zero = F.col("d") == 0
    merged = near.withColumn("_rank", rank).where(F.col("_rank") <= k).groupBy(*point).agg(F.coalesce(
        F.avg(F.when(zero, F.col("target"))),
        F.sum(F.when(~zero, F.col("target") / F.col("d"))) / F.sum(F.when(~zero, 1 / F.col("d")))).alias("knn_value"))
    # Points without any neighbour in another fold stay, with null.
    rest = first.where("parts IS NOT NULL").select(*point).join(merged, point, "left")
    return first.where("parts IS NULL").select(*point, "knn_value").union(rest).withColumnRenamed("fold", fold)


def nearest_in_group(spark: SparkSession, points: DataFrame, sites: DataFrame, group: str,
                     radius: float = X.EARTH_RADIUS_KM, max_levels: int = 40) -> DataFrame:
    """Per distinct (group, lat, lng) point: haversine distance to the nearest site of the same
    group, found by an expanding grid search instead of pairing every point with every site.

    A point is settled at a level when its nearest candidate in the 3 x 3 block is closer than
    a lower bound on the distance to anything outside the block; the last level spans the
    whole extent. Points of a group without sites get null.
    """
    pts = _materialise(spark, points.select(group, "lat", "lng").distinct())
    st = _materialise(spark, sites.select(group, F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")).distinct())
    stats = st.agg(F.count(F.lit(1)).alias("n"), F.min("s_lat").alias("y0"), F.max("s_lat").alias("y1"),
                   F.min("s_lng").alias("x0"), F.max("s_lng").alias("x1"),
                   F.max(F.abs("s_lat")).alias("ay")).first()
    q_ext = pts.agg(F.min("lat").alias("y0"), F.max("lat").alias("y1"), F.min("lng").alias("x0"),
                    F.max("lng").alias("x1"), F.max(F.abs("lat")).alias("ay")).first()
    if not stats["n"] or q_ext["y0"] is None:
        return pts.withColumn("dist", F.lit(None).cast("double"))
    extent = max(max(stats["y1"], q_ext["y1"]) - min(stats["y0"], q_ext["y0"]),
                 max(stats["x1"], q_ext["x1"]) - min(stats["x0"], q_ext["x0"]), 1e-9)
    cos_max = math.cos(math.radians(min(max(stats["ay"], q_ext["ay"]), 89.0)))
    km_per_deg = radius * math.pi / 180.0
    size = max(extent / max(math.sqrt(stats["n"] / 4.0), 1.0), 1e-7)
    settled = []
    remaining = pts
    for level in range(max_levels):
        last = size >= extent or level == max_levels - 1
        q = (remaining.withColumn("_qy", F.floor(F.col("lat") / size).cast("long"))
                      .withColumn("_qx", F.floor(F.col("lng") / size).cast("long")))
        offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                            for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
        qb = (q.select("*", F.explode(offsets).alias("_o"))
               .withColumn("_cy", F.col("_qy") + F.col("_o.dy")).withColumn("_cx", F.col("_qx") + F.col("_o.dx"))
               .drop("_o"))
        s = (st.withColumn("_cy", F.floor(F.col("s_lat") / size).cast("long"))
               .withColumn("_cx", F.floor(F.col("s_lng") / size).cast("long")))
        cand = (qb.join(s, [group, "_cy", "_cx"], "inner")
                  .withColumn("_d", X.haversine("lat", "lng", "s_lat", "s_lng", radius)))
        edge_lat = F.least(F.col("lat") - (F.col("_qy") - 1) * size, (F.col("_qy") + 2) * size - F.col("lat"))
        edge_lng = F.least(F.col("lng") - (F.col("_qx") - 1) * size, (F.col("_qx") + 2) * size - F.col("lng"))
        bound = F.least(edge_lat * km_per_deg, edge_lng * km_per_deg * cos_max) * 0.999
        best = (cand.groupBy(group, "lat", "lng", "_qy", "_qx").agg(F.min("_d").alias("dist"))
                    .withColumn("_ok", F.lit(True) if last else F.col("dist") < bound))
        best = _materialise(spark, best)
        done = best.filter("_ok").select(group, "lat", "lng", "dist")
        settled.append(done)
        remaining = _materialise(spark, remaining.join(done.select(group, "lat", "lng"),
                                                       [group, "lat", "lng"], "left_anti"))
        if last or remaining.isEmpty():
            break
        size *= 2
    out = settled[0]
    for d in settled[1:]:
        out = out.unionByName(d)
    return pts.join(out, [group, "lat", "lng"], "left")
