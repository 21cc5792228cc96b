"""Enrichment caches: address keys, worklists, upserts of attempt logs and merges into deals.

The caches are append-only attempt logs keyed by an address text. The current entry of a
key is a grouped max over (updated_at, tie-break, row), so reducing a log is one aggregate
with map-side combine, and re-running it on the union of an old state and new log rows
gives the same answer as running it on the whole log (upsert by key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators.core import count_if, dimension_join, pick_per_key

SUCCESS = "SUCCESS"

FEATURE_COLUMNS = ["bcRat", "vlRat", "strctCdNm", "is_violation", "dist_to_subway", "subway_line_count",
                   "cafe_count_200m"]
REGISTER_COLUMNS = ["status", "buildYear", "plottageAr", "parkingCount", "buildingName", "lat", "lng",
                    "road_address", "pubuse_items", "updated_at"]


def address_key(sgg="sggNm", umd="umdNm", jibun="jibun") -> Column:
    """``{district name}_{sub-district}_{lot}`` as received; null when any part is null."""
    return F.concat(X.col_of(sgg), F.lit("_"), X.col_of(umd), F.lit("_"), X.col_of(jibun))


def unique_key(code="sggCd", umd="umdNm", jibun="jibun") -> Column:
    """``{district code}_{sub-district}_{lot}`` as received; null when any part is null."""
    return F.concat(X.col_of(code), F.lit("_"), X.col_of(umd), F.lit("_"), X.col_of(jibun))


def current_features(log: DataFrame) -> DataFrame:
    """Latest SUCCESS entry per key of the feature-cache log, with the key's attempt count."""
    attempts = log.groupBy("unique_key").agg(F.count(F.lit(1)).alias("n_attempts"))
    ok = log.filter(F.col("status") == SUCCESS)
    cols = [c for c in ok.columns if c != "unique_key"]
    latest = pick_per_key(ok, ["unique_key"], ["updated_at", *cols], latest=True, columns=cols)
    return latest.join(attempts, "unique_key", "inner")


def current_registers(log: DataFrame) -> DataFrame:
    """Latest entry per key of the register-cache log (failures included: any entry counts);
    on equal times a SUCCESS row wins. Carries the key's attempt count."""
    attempts = log.groupBy("address_key").agg(F.count(F.lit(1)).alias("n_attempts"))
    cols = [c for c in log.columns if c not in ("address_key", "pubuse_items")]
    order = ["updated_at", (F.col("status") == SUCCESS).alias("is_ok"), *cols]
    latest = pick_per_key(log, ["address_key"], order, latest=True, columns=[*cols, "pubuse_items"])
    return latest.join(attempts, "address_key", "inner")


def feature_worklist(training: DataFrame, log: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct deal keys without any SUCCESS entry in the feature cache, with deal counts."""
    keyed = training.select(unique_key().alias("unique_key")).filter(F.col("unique_key").isNotNull())
    done = log.filter(F.col("status") == SUCCESS).select("unique_key").distinct()
    todo = (keyed.groupBy("unique_key").agg(F.count(F.lit(1)).alias("n_deals"))
                 .join(done, "unique_key", "left_anti"))
    if limit is not None:
        todo = todo.orderBy(F.col("n_deals").desc(), F.col("unique_key")).limit(limit)
    return todo


def missing_build_year(c="buildYear") -> Column:
    c = X.col_of(c)
    return c.isNull() | (F.trim(c) == "") | (F.trim(c) == "0")


def address_worklist(training: DataFrame, log: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct deal addresses that still miss a register fact and were never attempted."""
    keyed = (training.withColumn("address_key", address_key())
                     .filter(F.col("address_key").isNotNull()))
    needs = missing_build_year() | F.col("plottageAr").isNull()
    grouped = (keyed.groupBy("address_key")
                    .agg(F.min("sggNm").alias("sggNm"), F.min("umdNm").alias("umdNm"),
                         F.min("jibun").alias("jibun"), F.count(F.lit(1)).alias("n_deals"),
                         F.max(needs).alias("needs")))
    cached = log.select("address_key").distinct()
    todo = (grouped.filter("needs").drop("needs").join(cached, "address_key", "left_anti"))
    if limit is not None:
        todo = todo.orderBy(F.col("n_deals").desc(), F.col("address_key")).limit(limit)
    return todo


def enrichment_progress(training: DataFrame, log: DataFrame) -> DataFrame:
    """One row: distinct addresses, how many were attempted, how many currently succeed."""
    keys = (training.select(address_key().alias("address_key"))
                    .filter(F.col("address_key").isNotNull()).distinct())
    current = current_registers(log).select("address_key", (F.col("status") == SUCCESS).alias("ok"))
    joined = keys.join(current, "address_key", "left")
    return (joined.agg(F.count(F.lit(1)).alias("total"),
                       count_if(F.col("ok").isNotNull()).alias("cached"),
                       count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("success"))
                  .select("total", "cached", "success", (F.col("total") - F.col("cached")).alias("pending"),
                          F.when(F.col("total") > 0, 100.0 * F.col("cached") / F.col("total"))
                           .otherwise(F.lit(0.0)).alias("pct_cached")))


def merge_features(training: DataFrame, current: DataFrame) -> DataFrame:
    """Every deal once, with the seven cached features (null when not cached); any feature
    columns the deals carried before are dropped, never mixed with cached values."""
    deals = training.drop(*[c for c in FEATURE_COLUMNS if c in training.columns])
    deals = deals.withColumn("unique_key", unique_key())
    feats = current.select("unique_key", *FEATURE_COLUMNS)
    return dimension_join(deals, feats, ["unique_key"], "left")


def merge_registers(training: DataFrame, current: DataFrame) -> DataFrame:
    """Write cached register values into deal rows.

    Only keys whose current entry is a SUCCESS supply values. The deal's build year and lot
    area are kept unless missing (null, blank or '0' / null or 0); parking, name, coordinates
    and road address take the cached value whenever it is not null.
    """
    reg = (current.filter(F.col("status") == SUCCESS)
                  .select("address_key", F.lit(True).alias("_hit"),
                          F.col("buildYear").alias("_c_year"), F.col("plottageAr").alias("_c_plot"),
                          F.col("parkingCount").alias("_c_park"), F.col("buildingName").alias("_c_name"),
                          F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng"),
                          F.col("road_address").alias("_c_road"), F.col("pubuse_items").alias("_c_items")))
    deals = training.withColumn("address_key", address_key())
    out = dimension_join(deals, reg, ["address_key"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    plot = X.number("plottageAr")
    plot_missing = plot.isNull() | (plot == 0)
    out = (out
           .withColumn("build_year", F.when(hit & missing_build_year(), F.col("_c_year")).otherwise(F.col("buildYear")))
           .withColumn("plottage_ar", F.when(hit & plot_missing, F.col("_c_plot")).otherwise(plot))
           .withColumn("parking_count", F.when(hit, F.col("_c_park")).cast("int"))
           .withColumn("building_name", F.when(hit, F.col("_c_name")))
           .withColumn("lat", F.when(hit, F.col("_c_lat")))
           .withColumn("lng", F.when(hit, F.col("_c_lng")))
           .withColumn("road_address", F.when(hit, F.col("_c_road")))
           .withColumn("pubuse_items", F.when(hit, F.col("_c_items"))))
    return out.drop("_hit", "_c_year", "_c_plot", "_c_park", "_c_name", "_c_lat", "_c_lng", "_c_road", "_c_items")


def register_fill_counts(merged: DataFrame) -> DataFrame:
    """How many deal rows got each register column from the cache."""
    return merged.agg(
        count_if(missing_build_year() & ~missing_build_year("build_year")).alias("build_year"),
        count_if((X.number("plottageAr").isNull() | (X.number("plottageAr") == 0))
                 & F.col("plottage_ar").isNotNull() & (F.col("plottage_ar") != 0)).alias("plottage_ar"),
        count_if(F.col("parking_count").isNotNull()).alias("parking_count"),
        count_if(F.col("building_name").isNotNull()).alias("building_name"),
        count_if(F.col("lat").isNotNull()).alias("lat"),
        count_if(F.col("road_address").isNotNull()).alias("road_address"))
