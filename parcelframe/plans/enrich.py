"""Enrichment-cache jobs: worklists, cache upserts, merges into deals and the fills after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators import cache, encode, impute
from parcelframe.operators.core import dimension_join
from parcelframe.plans.deals import training_rows
from parcelframe.sources.tables import Tables

KEY = ["src_file", "item_pos"]


def feature_worklist(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return cache.feature_worklist(training_rows(spark, data_dir), t.feature_cache, limit)


def feature_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = cache.current_features(Tables(spark, data_dir).feature_cache)
    return cur.select("unique_key", *cache.FEATURE_COLUMNS, "updated_at", "n_attempts")


def feature_cache_upsert_job(spark: SparkSession, new_log: DataFrame, state_dir: str, version: int) -> DataFrame:
    """Fold new feature-cache log rows into the current cache at ``state_dir/v{version}``.

    The state keeps the full log of the key's attempts reduced to (current row, attempts), so
    a rerun with more rows re-reduces the union; each run writes a new version folder.
    """
    log = new_log
    if version > 0:
        log = spark.read.parquet(f"{state_dir}/log_v{version - 1}").unionByName(new_log)
    log.write.mode("overwrite").parquet(f"{state_dir}/log_v{version}")
    cur = cache.current_features(spark.read.parquet(f"{state_dir}/log_v{version}"))
    cur.write.mode("overwrite").parquet(f"{state_dir}/v{version}")
    return spark.read.parquet(f"{state_dir}/v{version}")


def merged_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the current cached external features attached by address key."""
    t = Tables(spark, data_dir)
    return cache.merge_features(training_rows(spark, data_dir), cache.current_features(t.feature_cache))


def merge_feature_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_feature_rows(spark, data_dir).select(*KEY, "unique_key", *cache.FEATURE_COLUMNS)


def register_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = cache.current_registers(Tables(spark, data_dir).address_cache)
    return cur.select("address_key", "status", "buildYear", "plottageAr", "parkingCount", "buildingName",
                      "lat", "lng", "road_address", "updated_at", "n_attempts")


def merged_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with register values written back from the current register cache."""
    t = Tables(spark, data_dir)
    return cache.merge_registers(training_rows(spark, data_dir), cache.current_registers(t.address_cache))


def merge_register_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_register_rows(spark, data_dir).select(
        *KEY, "address_key", "build_year", "plottage_ar", "parking_count", "building_name", "lat", "lng",
        "road_address")


def address_worklist(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return cache.address_worklist(training_rows(spark, data_dir), t.address_cache, limit)


def enrichment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cache.enrichment_progress(training_rows(spark, data_dir), t.address_cache)


def distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = cache.current_features(Tables(spark, data_dir).feature_cache)
    d = F.col("dist_to_subway")
    band = F.when(d <= 150, F.lit("near")).when(d <= 400, F.lit("mid")).when(d.isNotNull(), F.lit("far"))
    return cur.select("unique_key", "dist_to_subway", band.alias("band"))


def one_hot_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = cache.current_features(Tables(spark, data_dir).feature_cache)
    out = encode.one_hot_structure(cur.select("unique_key", "strctCdNm"))
    return out.drop("strctCdNm")


def ratio_out_of_range_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage ratio above 100 and floor-area ratio above 2000 replaced by land-use medians."""
    rows = merged_feature_rows(spark, data_dir)
    rows = impute.replace_out_of_range(rows, ["landUse"], "bcRat", 100.0, lo=0.0, flag="bc_fixed")
    rows = impute.replace_out_of_range(rows, ["landUse"], "vlRat", 2000.0, lo=0.0, flag="vl_fixed")
    return rows.select(*KEY, "bcRat", "vlRat", "bc_fixed", "vl_fixed")


def ratio_fix_counts(fixed: DataFrame) -> dict:
    row = fixed.agg(F.sum(F.col("bc_fixed").cast("int")).alias("bcRat"),
                    F.sum(F.col("vl_fixed").cast("int")).alias("vlRat")).first()
    return row.asDict()


def group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = merged_feature_rows(spark, data_dir)
    out = impute.fill_from_group(rows, ["umdNm"], ["bcRat", "vlRat", "dist_to_subway"], "median", default=0.0)
    return out.select(*KEY, "bcRat", "vlRat", "dist_to_subway")


def coordinate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = merged_register_rows(spark, data_dir)
    out = impute.fill_from_group(rows, ["umdNm"], ["lat", "lng"], "median", flag_suffix="_was_null")
    return out.select(*KEY, "lat", "lng", (F.col("lat_was_null") | F.col("lng_was_null")).alias("filled"))


def group_mean_fill(spark: SparkSession, data_dir: str, default_floor_ratio: float = 220.0) -> DataFrame:
    """Missing coverage ratios from the sub-district mean, else the overall one; missing floor-area
    ratios from the mean of the land use, else ``default_floor_ratio``."""
    rows = merged_feature_rows(spark, data_dir)
    filled = impute.fill_from_group(rows, ["umdNm"], ["bcRat"], "mean")
    means = impute.group_stats(rows, ["landUse"], {"vlRat": F.col("vlRat")}, "mean")
    return (dimension_join(filled, means, ["landUse"], "left")
            .select(*KEY, F.round("bcRat", 2).alias("bcRat"),
                    F.round(F.coalesce("vlRat", "_g_vlRat", F.lit(default_floor_ratio)), 2).alias("vlRat")))
