"""Deal-table jobs: training set, land-index master, base dataset and the reports on them.

Each public function takes ``(spark, data_dir)`` — ``data_dir`` holds the input tables as
``{name}.parquet`` — and returns a lazy DataFrame; ``*_job`` functions also write tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators import clean, landindex
from parcelframe.operators.core import count_if
from parcelframe.operators.quantiles import group_quantiles
from parcelframe.session import materialise, run_dir
from parcelframe.sources import csvfiles
from parcelframe.sources.tables import Tables

TRAINING_COLUMNS = ["src_file", "item_pos", "sggCd", "sggNm", "umdNm", "jibun", "deal_amount", "building_ar",
                    "dealYear", "dealMonth", "dealDay", "deal_ym", "buildingType", "buildingUse", "landUse",
                    "buyerGbn", "slerGbn"]
BASE_COLUMNS = ["src_file", "item_pos", "sgg_key", "deal_ym", "deal_amount", "building_ar", "land_index",
                "latest_index", "adjusted_price_per_m2"]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full typed training rows (every received field kept) for downstream jobs."""
    return clean.training_set(Tables(spark, data_dir).deals)


def base_rows(spark: SparkSession, data_dir: str, without: Iterable[str] = ()) -> DataFrame:
    """Full base-dataset rows: training rows with index columns and the adjusted unit price.

    Columns named in ``without`` are left out.
    """
    t = Tables(spark, data_dir)
    return landindex.base_dataset(clean.training_set(t.deals, without), t.regions, t.land_index_raw).drop(*without)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed deals without cancelled or unusable rows, one row per deal identity."""
    return training_rows(spark, data_dir).select(*TRAINING_COLUMNS)


def build_training_set_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the training set, the quarantined rows and the before/after dedup counts."""
    deals = Tables(spark, data_dir).deals
    clean.training_set(deals).write.mode("overwrite").parquet(f"{out_dir}/training_set")
    clean.quarantine(deals).write.mode("overwrite").parquet(f"{out_dir}/training_quarantine")
    counts = clean.training_counts(deals)
    counts.write.mode("overwrite").parquet(f"{out_dir}/training_counts")
    return {r["step"]: r["n_rows"] for r in spark.read.parquet(f"{out_dir}/training_counts").collect()}


def build_land_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index value per normalised district key and month."""
    return landindex.land_index_master(Tables(spark, data_dir).land_index_raw)


def build_land_index_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the master table and return the keys that had several published rows."""
    master = build_land_index(spark, data_dir)
    master.write.mode("overwrite").parquet(f"{out_dir}/land_index_master")
    return landindex.repeated_index_cells(spark.read.parquet(f"{out_dir}/land_index_master"))


def index_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landindex.key_collisions(t.regions, t.land_index_raw)


def build_base_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with monthly and base-month index and the time-adjusted price per m2."""
    return base_rows(spark, data_dir).select(*BASE_COLUMNS)


def build_base_dataset_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    base_rows(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/base_dataset")


def region_unit_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landindex.region_month_summary(base_rows(spark, data_dir))


def index_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landindex.index_match_report(base_rows(spark, data_dir))


def duplicate_deal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district code: raw rows, exact-duplicate rows and deal-identity duplicates."""
    deals = Tables(spark, data_dir).deals
    raw = deals.groupBy("sggCd").agg(F.count(F.lit(1)).alias("n_rows"))
    exact = deals.distinct().groupBy("sggCd").agg(F.count(F.lit(1)).alias("n_distinct"))
    typed = clean.with_typed_money_area(clean.drop_cancelled(deals)).filter(~clean.unusable())
    kept = typed.groupBy("sggCd").agg(F.count(F.lit(1)).alias("n_kept"))
    keys = typed.select(*clean.DEDUP_KEYS).distinct().groupBy("sggCd").agg(F.count(F.lit(1)).alias("n_keys"))
    out = raw.join(exact, "sggCd", "left").join(kept, "sggCd", "left").join(keys, "sggCd", "left")
    return out.select(
        "sggCd", "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_dupes"),
        (F.coalesce(F.col("n_kept"), F.lit(0)) - F.coalesce(F.col("n_keys"), F.lit(0))).cast("bigint")
        .alias("n_key_dupes"))


DEAL_VERSION_COLUMNS = ["src_file", "item_pos", "sggCd", "umdNm", "jibun", "dealAmount", "dealingGbn",
                        "estateAgentSggNm", "collected_at"]


def deal_versions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest collected version per deal identity; deals whose latest version is cancelled drop out."""
    state = clean.latest_versions(Tables(spark, data_dir).deals)
    return clean.live_versions(state).select(*DEAL_VERSION_COLUMNS)


def merge_deal_versions(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge a new batch of deal rows into a version state table (cancelled winners kept as
    tombstones so that an older version arriving later cannot resurrect a cancelled deal)."""
    return clean.latest_versions(state.unionByName(increment.select(*state.columns)))


def deal_versions_job(spark: SparkSession, increment: DataFrame, state_dir: str, version: int) -> DataFrame:
    """Apply one increment to the versioned state at ``state_dir/v{version-1}``, writing ``v{version}``.

    Each run writes a new version folder, so a job never overwrites the table it reads.
    """
    if version > 0:
        prev = spark.read.parquet(f"{state_dir}/v{version - 1}")
        merged = merge_deal_versions(prev, increment)
    else:
        merged = clean.latest_versions(increment)
    merged.write.mode("overwrite").parquet(f"{state_dir}/v{version}")
    return clean.live_versions(spark.read.parquet(f"{state_dir}/v{version}"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building age, raw unit price, strata and corporate flags per training row."""
    out = clean.engineered(training_rows(spark, data_dir), with_one_hot=False)
    return out.select("src_file", "item_pos", "age", "price_per_m2", "is_strata", "is_corporate_deal")


def engineered_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.engineered(training_rows(spark, data_dir), with_one_hot=True)


def floor_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    deals = Tables(spark, data_dir).deals
    return (deals.select("src_file", "item_pos", clean.floor_text("floor").alias("floor_norm"))
                 .dropDuplicates(["src_file", "item_pos"]))


def structure_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_rows(spark, data_dir)
    floor_num = F.coalesce(X.number("floor"), F.lit(5.0))
    year = F.coalesce(X.number("buildYear"), F.lit(2005.0))
    return t.select("src_file", "item_pos", floor_num.alias("floor_num"),
                    clean.structure_class(floor_num, year).alias("strct"))


def land_use_ratio_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_rows(spark, data_dir)
    return t.select("src_file", "item_pos", clean.land_use_vl_default("landUse").alias("vl_default"))


def drop_share_and_special_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that are neither share deals nor special-use buildings."""
    return clean.drop_share_and_special(training_rows(spark, data_dir)).select(*TRAINING_COLUMNS)


def region_preview(spark: SparkSession, data_dir: str, pattern: str = "구$", n: int = 12) -> DataFrame:
    """First ``n`` distinct (code, name) pairs whose name matches ``pattern``, with deal counts."""
    deals = Tables(spark, data_dir).deals
    return (deals.filter(F.coalesce(F.col("sggNm").rlike(pattern), F.lit(False)))
                 .groupBy("sggCd", "sggNm").agg(F.count(F.lit(1)).alias("n_deals"))
                 .orderBy("sggCd", "sggNm").limit(n))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and blank counts for every column of the raw deal table, in one pass."""
    deals = Tables(spark, data_dir).deals
    string_cols = {f.name for f in deals.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in deals.columns:
        aggs.append(count_if(F.col(c).isNull()).alias(f"null__{c}"))
        blank = (F.col(c).isNotNull() & (X.trimmed(c) == "")) if c in string_cols else F.lit(False)
        aggs.append(count_if(blank).alias(f"blank__{c}"))
    wide = deals.agg(*aggs)
    stack = ", ".join(f"'{c}', `null__{c}`, `blank__{c}`" for c in deals.columns)
    return wide.selectExpr("n_rows", f"stack({len(deals.columns)}, {stack}) as (column_name, n_null, n_blank)") \
               .select("column_name", "n_rows", "n_null", "n_blank")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and 5% / 95% quantiles of numeric columns; top value and share of categoricals.

    The base rows are stored once. The numeric columns take a global aggregate and exact quantiles, the
    categorical columns a grouped count of (column, value) pairs.
    """
    numeric = ["deal_amount", "building_ar", "adjusted_price_per_m2"]
    categorical = ["buildingUse", "landUse", "buyerGbn"]
    base = materialise(spark, base_rows(spark, data_dir).select(*numeric, *categorical))
    ends = {f"{c}__{name}": (c, q) for c in numeric for name, q in (("p05", 0.05), ("p95", 0.95))}
    found = group_quantiles(base, [], ends).first()
    num_aggs = []
    for c in numeric:
        num_aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                     *[F.lit(found and found[f"{c}__{p}"]).cast("double").alias(f"{c}__{p}") for p in ("p05", "p95")]]
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__p05`, `{c}__p95`" for c in numeric)
    nums = (base.agg(*num_aggs)
                .selectExpr(f"stack({len(numeric)}, {stack}) as (column_name, n_non_null, mean, p05, p95)")
                .select("column_name", "n_non_null", "mean", "p05", "p95",
                        F.lit(None).cast("string").alias("top_value"),
                        F.lit(None).cast("double").alias("top_share")))
    pairs = ", ".join(f"'{c}', `{c}`" for c in categorical)
    counts = (base.selectExpr(f"stack({len(categorical)}, {pairs}) as (column_name, value)")
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))))
    cats = (counts.groupBy("column_name")
                  .agg(F.sum("cnt").alias("total"),
                       F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)).alias("n_non_null"),
                       top.alias("top"))
                  .select("column_name", F.col("n_non_null").cast("bigint"),
                          F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("p05"),
                          F.lit(None).cast("double").alias("p95"), F.col("top.v").alias("top_value"),
                          (-F.col("top.neg") / F.col("total")).alias("top_share")))
    return nums.unionByName(cats)


def deal_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw deals as CSV files, read them back with declared types and log both row counts."""
    deals, path = Tables(spark, data_dir).deals, f"{run_dir(spark, 'deals-csv')}/deals"
    csvfiles.write_csv(deals, path)
    read = csvfiles.read_csv(spark, path, deals.schema)
    logging.getLogger(__name__).info("deals written: %d, read: %d", deals.count(), read.count())
    return read
