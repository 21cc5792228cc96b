"""Monthly land-price index: cleaning, key collisions and time correction of deal prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators.core import count_if, dimension_join

BASE_MONTH = "202603"
# District code of a city without a sub-district level, whose deals often carry no name.
NAMELESS_CITY_CODE = "36110"


def land_index_master(raw: DataFrame) -> DataFrame:
    """One index value per (district key, month): the mean of the non-null published values."""
    return (raw.filter(F.col("land_index").isNotNull())
               .select(X.region_key("sgg_name").alias("sgg_key"),
                       F.col("deal_ym").cast("string").alias("deal_ym"), "land_index")
               .groupBy("sgg_key", "deal_ym")
               .agg(F.avg("land_index").alias("land_index"), F.count(F.lit(1)).cast("int").alias("n_rows")))


def repeated_index_cells(master: DataFrame) -> DataFrame:
    """Keys that were published more than once for a month (averaged in the master)."""
    return master.filter(F.col("n_rows") > 1)


def key_collisions(regions: DataFrame, raw_index: DataFrame) -> DataFrame:
    """District keys that more than one distinct (trimmed) district name collapses to."""
    names = (regions.select(F.trim("sgg_nm").alias("name"))
             .union(raw_index.select(F.trim("sgg_name").alias("name")))
             .distinct())
    return (names.withColumn("sgg_key", X.region_key("name"))
                 .groupBy("sgg_key")
                 .agg(F.array_sort(F.collect_list("name")).alias("names"))
                 .withColumn("n_names", F.size("names").cast("int"))
                 .filter(F.col("n_names") > 1))


def fill_nameless_city(deals: DataFrame, regions: DataFrame) -> DataFrame:
    """``sgg_name_filled``: the received district name, or for deals of the nameless-city code
    with a blank name, the name from the region dimension (``sggNm`` stays as received)."""
    name = (regions.filter(F.col("sgg_cd") == NAMELESS_CITY_CODE)
                   .select(F.col("sgg_cd").alias("sggCd"), F.col("sgg_nm").alias("_city_nm")))
    out = dimension_join(deals, name, ["sggCd"], "left")
    fix = (F.col("sggCd") == NAMELESS_CITY_CODE) & X.is_blank("sggNm") & F.col("_city_nm").isNotNull()
    return (out.withColumn("sgg_name_filled", F.when(fix, F.col("_city_nm")).otherwise(F.col("sggNm")))
               .drop("_city_nm"))


def attach_index(deals: DataFrame, master: DataFrame, base_month: str = BASE_MONTH) -> DataFrame:
    """Monthly and base-month index per deal and the time-adjusted unit price.

    The master has one row per (key, month), so the joins never fan out. It grows with
    districts x months, not with deals, and is broadcast behind a row-count check.
    """
    month_idx = master.select("sgg_key", "deal_ym", "land_index")
    base_idx = master.filter(F.col("deal_ym") == base_month).select(
        "sgg_key", F.col("land_index").alias("latest_index"))
    name = "sgg_name_filled" if "sgg_name_filled" in deals.columns else "sggNm"
    out = deals.withColumn("sgg_key", X.region_key(name))
    out = dimension_join(out, month_idx, ["sgg_key", "deal_ym"], "left")
    out = dimension_join(out, base_idx, ["sgg_key"], "left")
    price = F.try_divide(F.col("deal_amount") * 10000, F.col("building_ar"))
    price = F.try_divide(price * F.col("latest_index"), F.col("land_index"))
    ok = F.col("land_index").isNotNull() & F.col("latest_index").isNotNull() & (F.col("building_ar") != 0)
    return out.withColumn("adjusted_price_per_m2", F.when(ok, price))


def base_dataset(training: DataFrame, regions: DataFrame, raw_index: DataFrame,
                 base_month: str = BASE_MONTH) -> DataFrame:
    deals = fill_nameless_city(training, regions)
    return attach_index(deals, land_index_master(raw_index), base_month)


def region_month_summary(base: DataFrame) -> DataFrame:
    """Deal count, priced count, exact median unit price and total amount per key and month."""
    return (base.filter(F.col("sgg_key").isNotNull())
                .groupBy("sgg_key", "deal_ym")
                .agg(F.count(F.lit(1)).alias("n_deals"),
                     F.count("adjusted_price_per_m2").alias("n_priced"),
                     F.median("adjusted_price_per_m2").alias("median_price"),
                     F.sum("deal_amount").alias("total_amount")))


def index_match_report(base: DataFrame) -> DataFrame:
    """Per received district name and month, deals without a monthly or a base-month index."""
    return (base.groupBy("sggNm", "deal_ym")
                .agg(F.count(F.lit(1)).alias("n_deals"),
                     count_if(F.col("land_index").isNull()).alias("n_no_month"),
                     count_if(F.col("latest_index").isNull()).alias("n_no_base"))
                .filter((F.col("n_no_month") + F.col("n_no_base")) > 0))
