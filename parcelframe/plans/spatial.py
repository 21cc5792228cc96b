"""Spatial feature jobs: stations, POI radius features, k-NN price surface, centres, hotspots,
out-of-fold encodings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators import cache, encode, outliers, spatial
from parcelframe.operators.core import latitude_key
from parcelframe.operators.quantiles import exact_median, group_quantiles
from parcelframe.plans.deals import base_rows
from parcelframe.sources.tables import DEAL_ITEM_FIELDS, Tables

KEY = ["src_file", "item_pos"]
PRICE = "adjusted_price_per_m2"
SUBWAY = "SW8"
CAFE = "CE7"
SUBWAY_RADIUS_M = 5000.0
CAFE_RADIUS_M = 200.0
REGISTER_INPUT = {"sggNm", "umdNm", "jibun", "buildYear", "plottageAr"}  # of a deal, to write register values into it
# What a deal has besides its key, price, place and date.
OTHER_FACTS = {*DEAL_ITEM_FIELDS, "deal_amount", "building_ar", "collected_at", "deal_ym", "sgg_key", "sgg_name_filled", "land_index",
               "latest_index", "build_year", "plottage_ar", "parking_count", "building_name", "road_address", "pubuse_items",
               } - {"sggCd", "sggNm", "umdNm", "dealYear", "dealMonth"}


def cached_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register-cache entries that carry coordinates, one per address key."""
    cur = cache.current_registers(Tables(spark, data_dir).address_cache)
    return cur.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("address_key", "lat", "lng")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the fixed station list per cached location (metres, haversine 6371000 m)."""
    stations = [r.asDict() for r in Tables(spark, data_dir).stations.collect()]
    loc = cached_locations(spark, data_dir)
    best = spatial.nearest_of_fixed(loc, stations)
    return loc.select("address_key", best["name"].alias("nearest_station"), best["dist"].alias("dist_to_station"),
                      best["lines"].alias("station_lines"))


def subway_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).pois.filter(F.col("category") == SUBWAY)


def nearest_subway_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    loc = cached_locations(spark, data_dir)
    pois = subway_pois(spark, data_dir).select("poi_id", "place_name", "lat", "lng")
    out = spatial.nearest_within(loc, pois, SUBWAY_RADIUS_M, "poi_id", site_cols=["poi_id", "place_name"])
    return out.select("address_key", "poi_id", "place_name", F.col("dist").alias("dist_to_subway"))


def cafe_count_200m(spark: SparkSession, data_dir: str) -> DataFrame:
    loc = cached_locations(spark, data_dir)
    cafes = Tables(spark, data_dir).pois.filter(F.col("category") == CAFE).select("poi_id", "lat", "lng")
    return spatial.count_within(loc, cafes, CAFE_RADIUS_M, "poi_id", name="cafe_count_200m")


def subway_line_counts(locations: DataFrame, subway: DataFrame, point_key: str = "address_key") -> DataFrame:
    """Per located point, the distinct lines at its nearest subway station within 5 km: line
    labels of in-range subway POIs whose name contains the nearest POI's base station name
    (at least 1 when a station is in range; null when none is)."""
    base = F.substring_index(F.substring_index(F.col("place_name"), " ", 1), "역", 1)
    label = F.coalesce(F.get(F.split(F.col("category_name"), " > "), 2), F.col("place_name"))
    lines = spatial.lines_at_nearest(locations, subway.withColumns({"base": base, "label": label}), SUBWAY_RADIUS_M,
                                     point_key, "subway_line_count")
    return locations.select(point_key).join(lines, point_key, "left")


def transfer_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines at the nearest subway station of each cached location."""
    return subway_line_counts(cached_locations(spark, data_dir), subway_pois(spark, data_dir))


def priced_rows(spark: SparkSession, data_dir: str, base: DataFrame | None = None, without: Iterable[str] = ()) -> DataFrame:
    """Quantile-trimmed base rows with a price, coordinates from the register cache and a fold.

    The result feeds every spatial and encoding step, so it is stored once in the shared folder
    instead of being recomputed by each of them. ``base`` takes base rows that are stored already.
    Columns named in ``without`` are left out, so they are neither stored nor moved by later steps.
    """
    if base is None:
        base = spatial._materialise(spark, base_rows(spark, data_dir, set(without) - REGISTER_INPUT))
    kept, _ = outliers.quantile_trim(base, PRICE, 0.02, 0.98)
    registers = cache.current_registers(Tables(spark, data_dir).address_cache)
    rows = cache.merge_registers(kept.filter(F.col(PRICE).isNotNull()), registers).drop("address_key")
    return spatial._materialise(spark, encode.with_fold(rows, 5).drop(*without))


def placed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced rows with only their price, place, date and fold, for jobs that need nothing else."""
    return priced_rows(spark, data_dir, without=OTHER_FACTS)


def knn_rows(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Priced rows with ``spatial_knn_price`` (15 nearest other-fold rows, inverse distance)."""
    rows = placed_rows(spark, data_dir) if rows is None else rows
    with_xy = rows.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    surf = spatial.knn_surface(spark, with_xy.withColumnRenamed(PRICE, "target"), k=15)
    mean_all = rows.agg(F.avg(PRICE).alias("m")).first()["m"]
    out = (rows.withColumn("lat_key", latitude_key(KEY))
               .join(surf.withColumnRenamed("lat", "lat_key"), ["lat_key", "lng", "fold"], "left")
               .select("lat", "lng", "fold", *[c for c in rows.columns if c not in ("lat", "lng", "fold")], "knn_value"))
    value = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.col("knn_value"))
    return out.withColumn("spatial_knn_price",
                          X.round_even(F.coalesce(value, F.lit(mean_all).cast("double")), 2)).drop("knn_value")


def knn_price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_rows(spark, data_dir).select(*KEY, "spatial_knn_price")


def with_centre_distance(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Distance (km, radius 6367, 4 dp) from each row to the median point of its district code.

    The medians are read from ``stored``, the same rows as a stored table, as they take several passes.
    """
    xy = stored.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    centres = group_quantiles(xy, ["sggCd"], {"_clat": ("lat", 0.5), "_clng": ("lng", 0.5)})
    centres = spatial._materialise(rows.sparkSession, centres)
    out = rows.join(centres, "sggCd", "left")
    clat = F.coalesce(F.col("_clat"), F.lit(exact_median(xy, "lat")).cast("double"))
    clng = F.coalesce(F.col("_clng"), F.lit(exact_median(xy, "lng")).cast("double"))
    d = X.haversine("lat", "lng", clat, clng, X.EARTH_RADIUS_CENTRE_KM)
    return out.withColumn("dist_to_sgg_center", X.round_even(d, 4)).drop("_clat", "_clng")


def momentum(year="dealYear", month="dealMonth") -> F.Column:
    """Season index (year - 2021) * 4 + month div 3: December shares a value with the next
    January and February."""
    return ((X.col_of(year).try_cast("int") - 2021) * 4 + F.floor(X.col_of(month).try_cast("int") / 3)).cast("int")


def spatiotemporal_rows(spark: SparkSession, data_dir: str, priced: DataFrame | None = None) -> DataFrame:
    priced = placed_rows(spark, data_dir) if priced is None else priced
    return with_centre_distance(knn_rows(spark, data_dir, priced), priced).withColumn("price_momentum", momentum())


def spatiotemporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatiotemporal_rows(spark, data_dir).select(*KEY, "dist_to_sgg_center", "spatial_knn_price",
                                                       "price_momentum")


def hotspots_of(rows: DataFrame) -> DataFrame:
    """Per received district name: rows priced at or above the district's 95th percentile."""
    xy = rows.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("sggNm").isNotNull())
    p95 = group_quantiles(xy, ["sggNm"], {"_p95": (PRICE, 0.95)})
    return (xy.join(p95, "sggNm").filter(F.col(PRICE) >= F.col("_p95"))
              .select("sggNm", *KEY, "lat", "lng", PRICE))


def region_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots_of(placed_rows(spark, data_dir))


def with_hotspot_distance(spark: SparkSession, rows: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Minimum haversine distance (km, 6371.0) to the hotspots of the row's own district;
    rows without coordinates or district get the median of the computed distances.

    The nearest hotspot is found per distinct (district, point) by a grid search within the
    district, so a large district never pairs all of its rows with all of its hotspots.
    """
    xy = rows.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("sggNm").isNotNull())
    near = spatial._materialise(spark, spatial.nearest_in_group(spark, xy, hotspots, "sggNm", X.EARTH_RADIUS_KM))
    place = ["sggNm", "lat", "lng"]
    med = exact_median(spatial._materialise(spark, xy.select(*place).join(near, place, "left").select("dist")), "dist")
    # The distances join the rows by their place. Joining them by row key would move all rows once more.
    known = near.select("sggNm", F.col("lat").alias("_lat"), "lng", F.col("dist").alias("dist_to_closest_hotspot"))
    out = rows.withColumn("_lat", latitude_key(KEY)).join(known, ["sggNm", "_lat", "lng"], "left")
    return out.select(*rows.columns, F.coalesce("dist_to_closest_hotspot", F.lit(med).cast("double")).alias("dist_to_closest_hotspot"))


def closest_hotspot_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = placed_rows(spark, data_dir)
    return with_hotspot_distance(spark, rows, hotspots_of(rows)).select(*KEY, "dist_to_closest_hotspot")


def with_oof_encoding(rows: DataFrame) -> DataFrame:
    """Out-of-fold mean log price of the same sub-district (other folds only), on money scale;
    no other-fold rows or a null sub-district fall back to the global median log price."""
    y = F.log1p(F.col(PRICE))
    rows = rows.withColumn("_y", y)
    out = encode.out_of_fold_mean(rows, "umdNm", "_y", "fold", "_m", exact_median(rows, "_y"))
    return out.withColumn("umd_encoded_oof", F.expm1("_m")).drop("_y", "_m")


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_oof_encoding(placed_rows(spark, data_dir)).select(*KEY, "umd_encoded_oof")


def oof_hotspot_rows(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    rows = knn_rows(spark, data_dir) if rows is None else rows
    rows = with_oof_encoding(rows)
    return with_hotspot_distance(spark, rows, hotspots_of(rows))


def oof_hotspot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return oof_hotspot_rows(spark, data_dir).select(*KEY, "umd_encoded_oof", "dist_to_closest_hotspot")


def momentum_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = placed_rows(spark, data_dir)
    rows = with_hotspot_distance(spark, spatial._materialise(spark, spatiotemporal_rows(spark, data_dir, priced)), hotspots_of(priced))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.min("price_momentum").alias("min_momentum"),
                    F.max("price_momentum").alias("max_momentum"),
                    F.avg("dist_to_sgg_center").alias("mean_center_km"),
                    F.avg("dist_to_closest_hotspot").alias("mean_hotspot_km"))
