"""Price trims, imputation and encoding jobs over the training and base datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators import comparables, encode, impute, outliers
from parcelframe.plans.deals import base_rows, training_rows

PRICE = "adjusted_price_per_m2"
KEY = ["src_file", "item_pos"]


def quantile_trimmed_rows(spark: SparkSession, data_dir: str, approximate: bool = False) -> tuple[DataFrame, dict]:
    """Base rows without prices outside the 2nd-98th percentile (null prices kept)."""
    return outliers.quantile_trim(base_rows(spark, data_dir), PRICE, 0.02, 0.98, approximate)


def quantile_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = quantile_trimmed_rows(spark, data_dir)
    return kept.select(*KEY, PRICE)


def quantile_price_trim_report(spark: SparkSession, data_dir: str) -> dict:
    base = base_rows(spark, data_dir)
    kept, bounds = outliers.quantile_trim(base, PRICE, 0.02, 0.98)
    return outliers.trim_report(base, kept, bounds)


def iqr_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = outliers.iqr_trim(base_rows(spark, data_dir), PRICE)
    return kept.select(*KEY, PRICE)


def iqr_price_trim_report(spark: SparkSession, data_dir: str) -> dict:
    base = base_rows(spark, data_dir)
    kept, bounds = outliers.iqr_trim(base, PRICE)
    return outliers.trim_report(base, kept, bounds)


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` earlier sales of the same sub-district and building use that are closest in area to each deal,
    as evidence for its valuation."""
    kept, _ = quantile_trimmed_rows(spark, data_dir)
    year, month, day = (F.col(c).try_cast("int") for c in ("dealYear", "dealMonth", "dealDay"))
    sales = kept.where(F.col(PRICE).isNotNull()).select(
        *KEY, "sggCd", "umdNm", "buildingUse", (year * 10_000 + month * 100 + day).alias("day"),
        F.col("building_ar").alias("size"), F.col(PRICE).alias("price"))
    found = comparables.nearest_earlier(spark, sales, ["sggCd", "umdNm", "buildingUse"], k)
    return found.withColumnRenamed("gap", "area_gap")


def approx_price_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile trim whose bounds come from a one-pass sketch, for inputs too large for exact ranks."""
    kept, b = quantile_trimmed_rows(spark, data_dir, approximate=True)
    return kept.select(*KEY, PRICE, F.lit(b["lo"]).cast("double").alias("lo"),
                       F.lit(b["hi"]).cast("double").alias("hi"))


def approx_region_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per district key: exact count and sketch quartiles of the adjusted unit price."""
    priced = base_rows(spark, data_dir).filter(F.col(PRICE).isNotNull() & F.col("sgg_key").isNotNull())
    q = F.percentile_approx(PRICE, [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy("sgg_key").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                  .select("sgg_key", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                          F.col("q")[2].alias("q75")))


def build_year_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing build years from the district median, else the global median, as integers."""
    t = training_rows(spark, data_dir).withColumn("y", X.number("buildYear"))
    filled = impute.fill_from_group(t, ["sggNm"], ["y"], "median", flag_suffix="_missing")
    return filled.select(*KEY, F.rint("y").cast("int").alias("build_year"), F.col("y_missing").alias("filled"))


def group_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_rows(spark, data_dir)
    out = impute.fill_mode(t, ["umdNm"], ["landUse", "buildingUse"])
    return out.select(*KEY, "landUse", "buildingUse")


def label_encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_rows(spark, data_dir).select(*KEY, "buildingUse", "landUse", "buyerGbn")
    t = encode.label_codes(t, "buildingUse", "building_use_code")
    t = encode.label_codes(t, "landUse", "land_use_code")
    t = encode.label_codes(t, "buyerGbn", "buyer_code")
    return t.select(*KEY, "building_use_code", "land_use_code", "buyer_code")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return encode.with_fold(training_rows(spark, data_dir), k).select(*KEY, "fold")


def stable_split(spark: SparkSession, data_dir: str, test_percent: int = 20) -> DataFrame:
    return encode.with_test_flag(training_rows(spark, data_dir), test_percent).select(*KEY, "is_test")


def regression_metrics_of(pairs: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """R2, MAPE and MAE of predictions ``p`` against actuals ``y`` in one aggregate pass."""
    pairs = pairs.filter(F.col(y).isNotNull() & F.col(p).isNotNull())
    err = F.col(y) - F.col(p)
    sst = F.var_pop(y) * F.count(F.lit(1))
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(sst != 0, 1 - F.sum(err * err) / sst).alias("r2"),
        (100 * F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(1e-12)))).alias("mape"),
        F.avg(F.abs(err)).alias("mae"))
