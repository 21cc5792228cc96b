"""Register jobs: typed title facts, common-area matching and the common-area / parking repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators import cache, register
from parcelframe.operators.core import count_if
from parcelframe.plans.deals import training_rows
from parcelframe.session import materialise
from parcelframe.sources.tables import Tables

KEY = ["src_file", "item_pos"]


def register_title_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    out = register.title_fields(Tables(spark, data_dir).register_titles)
    return out.select("title_pk", "build_year", "plat_area", "parking_total", "bc_rat", "vl_rat", "strct",
                      "is_violation")


def register_fallback_of(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """Chosen title and fallback level for each requested (code, dong, main, sub) lot."""
    return register.fallback_titles(requests, titles).select(*register.LOT_KEYS, "level", "title_pk")


def unwrap_register_items_of(payloads: DataFrame) -> DataFrame:
    """Item rows of register payloads keyed by lot."""
    out = register.unwrap_items(payloads)
    return out.select(*register.LOT_KEYS, "item_pos", "title_pk", "bldNm", "bcRat", "vlRat")


def common_area_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return register.common_area_match(training_rows(spark, data_dir), t.register_units)


def common_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return common_area_rows(spark, data_dir)


def mask_false_zeros(rows: DataFrame) -> DataFrame:
    """Null the false zeros of ``pubuse_ar`` and ``parking_count``, keeping the raw values.

    A zero common area is never real; zero parking is kept only for small old buildings
    (built before 1980 and at most 30 m2), where it is plausible.
    """
    year = X.number("build_year")
    keep_zero = F.coalesce((year < 1980) & (F.col("building_ar") <= 30), F.lit(False))
    return (rows.withColumn("pubuse_ar_raw", F.col("pubuse_ar"))
                .withColumn("parking_raw", F.col("parking_count"))
                .withColumn("pubuse_ar", F.when(F.col("pubuse_ar") == 0, F.lit(None).cast("double"))
                                          .otherwise(F.col("pubuse_ar")))
                .withColumn("parking_count", F.when((F.col("parking_count") == 0) & ~keep_zero,
                                                    F.lit(None).cast("int")).otherwise(F.col("parking_count"))))


def with_register_facts(deals: DataFrame, t: Tables) -> DataFrame:
    """Deals with the register values of their address and ``pubuse_ar`` from the unit match, false zeros nulled.

    ``deals`` are read for both, so they should be stored.
    """
    areas = register.common_area_match(deals, t.register_units).select(*KEY, "pubuse_ar")
    return mask_false_zeros(cache.merge_registers(deals, cache.current_registers(t.address_cache)).join(areas, KEY, "left"))


def masked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register-merged deal rows with common area from the unit match and false zeros nulled."""
    return with_register_facts(materialise(spark, training_rows(spark, data_dir)), Tables(spark, data_dir))


def false_zero_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    return masked_rows(spark, data_dir).select(*KEY, "pubuse_ar", "parking_count")


def masking_counts(masked: DataFrame) -> dict:
    row = masked.agg(count_if(F.col("pubuse_ar_raw").isNotNull() & F.col("pubuse_ar").isNull()).alias("pubuse_ar"),
                     count_if(F.col("parking_raw").isNotNull() & F.col("parking_count").isNull())
                     .alias("parking_count")).first()
    return row.asDict()


def backsolve_common_parking(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fill missing common area and parking from group ratios.

    share = area / (area + common) and ratio = parking / area are averaged per ``keys``
    (default sub-district and building use), falling back to the global means; the share is
    clipped at 0.99 before ``common = area * (1/share - 1)``; both columns are rounded to 2
    decimals. The group means come from one grouped aggregate joined back by key.
    """
    keys = keys or ["umdNm", "buildingUse"]
    share = F.try_divide(F.col("building_ar"), F.col("building_ar") + F.col("pubuse_ar"))
    ratio = F.try_divide(F.col("parking_count").cast("double"), F.col("building_ar"))
    rows = rows.withColumn("_share", share).withColumn("_ratio", ratio)
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    stats = materialise(rows.sparkSession, rows.filter(not_null).groupBy(*keys)
                        .agg(F.avg("_share").alias("_gs"), F.avg("_ratio").alias("_gr")))
    g = rows.agg(F.avg("_share").alias("s"), F.avg("_ratio").alias("r")).first()
    rows = rows.join(stats, keys, "left")
    s = F.coalesce(F.col("_gs"), F.lit(g["s"]).cast("double"))
    s = X.clip_upper(s, 0.99)
    r = F.coalesce(F.col("_gr"), F.lit(g["r"]).cast("double"))
    common = F.coalesce(F.col("pubuse_ar"), F.col("building_ar") * (F.try_divide(F.lit(1.0), s) - 1))
    parking = F.coalesce(F.col("parking_count").cast("double"), F.col("building_ar") * r)
    return (rows.withColumn("pubuse_ar", X.round_even(common, 2))
                .withColumn("parking", X.round_even(parking, 2))
                .drop("_share", "_ratio", "_gs", "_gr"))


def backsolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, common area and parking of the masked rows, the missing ones back-solved from group ratios."""
    used = [*KEY, "umdNm", "buildingUse", "building_ar", "pubuse_ar", "parking_count"]
    return backsolve_common_parking(materialise(spark, masked_rows(spark, data_dir).select(*used)))


def ratio_backsolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return backsolved_rows(spark, data_dir).select(*KEY, "pubuse_ar", "parking")
