"""The cleaning stage: from the base deal set with register facts to the cleaned deal set.

Steps, in order: register values written back from the register cache, common area from the
unit match, floor text normalised, false zeros of common area and parking nulled, gaps filled
first from the same building (same building name and road address) and then back-solved
from sub-district / building-use ratios, exclusive rate and parking density derived, and
price outliers outside the 2nd-98th percentile of the adjusted unit price dropped.
Every group statistic is one grouped aggregate joined back by key.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators import clean, impute, outliers
from parcelframe.operators.core import count_if
from parcelframe.plans.deals import base_rows
from parcelframe.plans.register import backsolve_common_parking, with_register_facts
from parcelframe.session import materialise
from parcelframe.sources.tables import Tables

KEY = ["src_file", "item_pos"]
PRICE = "adjusted_price_per_m2"
BUILDING = ["building_name", "road_address"]
CLEAN_COLUMNS = ["src_file", "item_pos", "sggCd", "sggNm", "umdNm", "jibun", "floor", "buildingType", "buildingUse",
                 "building_ar", "build_year", "plottage_ar", "building_name", "road_address", "lat", "lng",
                 "pubuse_ar", "parking", "exclusive_rate", "parking_density", "deal_ym", PRICE]
# Received fields that neither the cleaning steps nor the cleaned columns use.
NOT_CLEANED = {"dealAmount", "cdealType", "dealYear", "dealMonth", "dealDay", "landUse", "buyerGbn", "slerGbn", "dealingGbn",
               "estateAgentSggNm", "collected_at", "deal_amount", "land_index", "latest_index", "sgg_key", "sgg_name_filled"}


def fill_from_building(rows: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with the mean over the other deals of the same building; no
    global fallback (what stays null is left to the ratio back-solve).

    Most deals have no known building. Each gets a join key of its own, so they don't meet in one task.
    """
    building = F.to_json(F.array(*(keys or BUILDING)), {"ignoreNullFields": "false"})
    known = reduce(and_, [F.col(k).isNotNull() for k in keys or BUILDING])
    rows = rows.withColumn("_building", F.when(known, building).otherwise(F.concat(F.lit("-"), X.row_key_text())))
    stats = impute.group_stats(rows.where(known), ["_building"], {c: F.col(c) for c in columns}, "mean")
    out = rows.join(stats, "_building", "left").drop("_building")
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_g_{c}")))
    return out.drop(*[f"_g_{c}" for c in columns])


def prepared_rows(spark: SparkSession, data_dir: str, without: Iterable[str] = ()) -> DataFrame:
    """Base rows with register values, common area, normalised floor and false zeros nulled.

    Columns named in ``without`` are neither stored nor moved.
    """
    rows = with_register_facts(materialise(spark, base_rows(spark, data_dir, without)), Tables(spark, data_dir))
    return (rows.withColumn("floor", clean.floor_text("floor"))
                .withColumn("parking_count", F.col("parking_count").cast("double")))


def filled_rows(spark: SparkSession, data_dir: str, without: Iterable[str] = ()) -> DataFrame:
    """Prepared rows with common area and parking filled and the two derived ratios."""
    rows = materialise(spark, prepared_rows(spark, data_dir, without).drop("pubuse_items"))
    rows = backsolve_common_parking(materialise(spark, fill_from_building(rows, ["pubuse_ar", "parking_count"])))
    area = F.col("building_ar")
    return (rows.withColumn("exclusive_rate", X.round_even(F.try_divide(area, area + F.col("pubuse_ar")), 4))
                .withColumn("parking_density", X.round_even(F.try_divide(F.col("parking"), area), 4)))


def cleaned_rows(spark: SparkSession, data_dir: str, without: Iterable[str] = ()) -> tuple[DataFrame, dict]:
    """The cleaned deal set and the price bounds used to trim it (null prices are kept)."""
    return outliers.quantile_trim(filled_rows(spark, data_dir, without), PRICE, 0.02, 0.98)


def clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = cleaned_rows(spark, data_dir, NOT_CLEANED)
    return kept.select(*CLEAN_COLUMNS)


def clean_deals_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the cleaned deal set to ``out_dir/clean`` and report what each step changed."""
    kept, bounds = cleaned_rows(spark, data_dir)
    kept.write.mode("overwrite").parquet(f"{out_dir}/clean")
    written = spark.read.parquet(f"{out_dir}/clean")
    report = prepared_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows_in"),
        count_if(F.col("floor") == "Unknown").alias("floor_unknown"),
        count_if(F.col("pubuse_ar_raw") == 0).alias("pubuse_zero_masked"),
        count_if((F.col("parking_raw") == 0) & F.col("parking_count").isNull()).alias("parking_zero_masked"),
    ).first().asDict()
    report.update(written.agg(count_if(F.col("pubuse_ar").isNull()).alias("pubuse_still_null"),
                              count_if(F.col("parking").isNull()).alias("parking_still_null"),
                              F.count(F.lit(1)).alias("rows_out")).first().asDict())
    report.update(bounds)
    report["outliers_removed"] = report["rows_in"] - report["rows_out"]
    return report
