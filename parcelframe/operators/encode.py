"""Encodings: stable folds and splits, label codes, one-hot, full-data and out-of-fold target means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators.core import dimension_join
from parcelframe.session import materialise

# Structure classes that get their own one-hot column; everything else is "other".
STRUCTURE_CLASSES = [
    ("strct_rc", "철근콘크리트구조"),
    ("strct_src", "철골철근콘크리트구조"),
    ("strct_steel", "일반철골구조"),
    ("strct_brick", "벽돌구조"),
    ("strct_pc", "프리케스트콘크리트구조"),
]
OTHER_STRUCTURE = "기타구조"


def with_fold(df: DataFrame, k: int = 5, name: str = "fold") -> DataFrame:
    """Cross-validation fold from a content hash of the row key (src_file, item_pos)."""
    return df.withColumn(name, X.hash_bucket(X.row_key_text(), k))


def with_test_flag(df: DataFrame, test_percent: int = 20, name: str = "is_test") -> DataFrame:
    """Stable 80/20 split: the key's hash modulo 100 below ``test_percent`` is test."""
    return df.withColumn(name, X.hash_bucket(X.row_key_text(), 100) < test_percent)


def label_codes(df: DataFrame, column: str, code_name: str) -> DataFrame:
    """0-based code of each value among the sorted distinct non-null values; null gets -1.

    The dictionary holds one row per distinct value, so it is small for categorical columns;
    it is numbered by a window over the distinct values only.
    """
    dictionary = (df.select(column).filter(F.col(column).isNotNull()).distinct()
                    .withColumn(code_name, (F.row_number().over(Window.orderBy(column)) - 1).cast("int")))
    out = dimension_join(df, dictionary, [column], "left")
    return out.withColumn(code_name, F.coalesce(F.col(code_name), F.lit(-1)))


def structure_label(strct_text) -> F.Column:
    s = F.trim(X.col_of(strct_text))
    return F.when(s.isin([v for _, v in STRUCTURE_CLASSES]), s).otherwise(F.lit(OTHER_STRUCTURE))


def one_hot_structure(df: DataFrame, column: str = "strctCdNm") -> DataFrame:
    """Six 0/1 columns: the five declared structure classes and 'other' (blank and null too)."""
    s = F.coalesce(F.trim(F.col(column)), F.lit(""))
    cols = [F.coalesce((s == v).cast("int"), F.lit(0)).alias(name) for name, v in STRUCTURE_CLASSES]
    other = (~s.isin([v for _, v in STRUCTURE_CLASSES])).cast("int").alias("strct_other")
    return df.select("*", *cols, other)


def target_mean(df: DataFrame, key: str, target: str, out: str, digits: int | None = 2) -> DataFrame:
    """Full-data mean target per key (null key or unseen: global mean)."""
    means = materialise(df.sparkSession, df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg(target).alias("_m")))
    g = df.agg(F.avg(target).alias("v")).first()["v"]
    res = dimension_join(df, means, [key], "left")
    val = F.coalesce(F.col("_m"), F.lit(g).cast("double"))
    if digits is not None:
        val = X.round_even(val, digits)
    return res.withColumn(out, val).drop("_m")


def out_of_fold_mean(df: DataFrame, key: str, value, fold: str, out: str, fallback) -> DataFrame:
    """Mean of ``value`` over rows with the same ``key`` in the other folds.

    One grouped aggregate of (sum, count) per (key, fold); a key's total minus its own fold's
    partial gives the other folds' sum and count, so a row's own value never enters its mean.
    Rows without such rows (or with a null key) get ``fallback``.
    """
    v = X.col_of(value)
    parts = (df.filter(F.col(key).isNotNull())
               .groupBy(key, fold).agg(F.sum(v).alias("_s"), F.count(v).alias("_c")))
    w = Window.partitionBy(key)
    parts = (parts.withColumn("_ts", F.sum("_s").over(w)).withColumn("_tc", F.sum("_c").over(w))
                  .select(key, fold, (F.col("_ts") - F.col("_s")).alias("_os"),
                          (F.col("_tc") - F.col("_c")).alias("_oc")))
    res = dimension_join(df, materialise(df.sparkSession, parts), [key, fold], "left")
    mean = F.when(F.col("_oc") > 0, F.col("_os") / F.col("_oc"))
    return res.withColumn(out, F.coalesce(mean, F.lit(fallback).cast("double"))).drop("_os", "_oc")


ALL_FOLDS = -1


def text_value_means(df: DataFrame, columns: list[str], value: str, fold: str) -> DataFrame:
    """Mean of ``value`` per text value and fold, over the rows of the *other* folds: ``name, text, fold, mean``.

    The rows for :data:`ALL_FOLDS` hold the mean over all folds, for rows that took no part. All columns are
    summed up in one pass. A null text counts as 'Unknown'; rows without ``value`` are left out.
    """
    texts = F.array(*[F.struct(F.lit(c).alias("name"), F.coalesce(c, F.lit("Unknown")).alias("text")) for c in columns])
    parts = (df.where(F.col(value).isNotNull()).select(F.explode(texts).alias("_t"), F.col(fold).alias("fold"), F.col(value).alias("_v"))
             .groupBy("_t.name", "_t.text", "fold").agg(F.sum("_v").alias("_s"), F.count("_v").alias("_n")))
    per_text = Window.partitionBy("name", "text")
    others = parts.select("name", "text", "fold", (F.sum("_s").over(per_text) - F.col("_s")).alias("_s"),
                          (F.sum("_n").over(per_text) - F.col("_n")).alias("_n"))
    whole = (parts.groupBy("name", "text").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
             .select("name", "text", F.lit(ALL_FOLDS).alias("fold"), "_s", "_n"))
    return others.union(whole).where("_n > 0").select("name", "text", "fold", (F.col("_s") / F.col("_n")).alias("mean"))


def with_text_means(df: DataFrame, columns: list[str], means: DataFrame, fold: str, fallback: float) -> DataFrame:
    """Replace text columns by the means of :func:`text_value_means`; a value without one gets ``fallback``."""
    for c in columns:
        own = means.where(F.col("name") == c).select(F.col("text").alias("_text"), F.col("fold").alias(fold), F.col("mean").alias("_mean"))
        df = (dimension_join(df.withColumn("_text", F.coalesce(c, F.lit("Unknown"))), own, ["_text", fold], "left")
              .withColumn(c, F.coalesce("_mean", F.lit(fallback).cast("double"))).drop("_text", "_mean"))
    return df
