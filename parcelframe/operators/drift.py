"""Change of value distributions between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.operators.core import count_if


def value_drift(train: DataFrame, new: DataFrame, fields: list[str]) -> DataFrame:
    """Per field, how far the values of ``new`` depart from those of ``train``; one row per field.

    ``distance`` is half the sum of the differences between each value's shares, null being a value too:
    0 for equal distributions, 1 when no value is common. ``unseen_share`` is the share of new values that
    training rows never have. All fields are counted in one pass; shares of no rows are null.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]))
    sides = [df.select(pairs.alias("_p"), F.lit(is_new).alias("_new")) for df, is_new in ((train, False), (new, True))]
    counts = (sides[0].union(sides[1]).groupBy("_p.field", "_p.value")
              .agg(count_if(~F.col("_new")).alias("t"), count_if(F.col("_new")).alias("n")))
    null, zero = F.col("value").isNull(), F.lit(0)
    totals = counts.groupBy("field").agg(
        F.sum("t").alias("n_train"), F.sum("n").alias("n_new"), F.sum(F.when(null, F.col("t")).otherwise(zero)).alias("null_train"),
        F.sum(F.when(null, F.col("n")).otherwise(zero)).alias("null_new"),
        F.sum(F.when(~null & (F.col("t") == 0), F.col("n")).otherwise(zero)).alias("unseen"))
    change = F.abs(F.try_divide("t", "n_train") - F.try_divide("n", "n_new"))
    distances = (counts.join(F.broadcast(totals.select("field", "n_train", "n_new")), "field")
                 .groupBy("field").agg((F.sum(change) / 2).alias("distance")))
    named = train.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    rows = named.join(totals, "field", "left").join(distances, "field", "left")
    return rows.select(
        "field", F.coalesce("n_train", zero).cast("long").alias("n_train"), F.coalesce("n_new", zero).cast("long").alias("n_new"),
        F.try_divide("null_train", "n_train").alias("null_share_train"), F.try_divide("null_new", "n_new").alias("null_share_new"),
        F.try_divide(F.col("unseen"), F.col("n_new") - F.col("null_new")).alias("unseen_share"), "distance")
