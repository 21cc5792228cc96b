"""Group-wise imputation: mean, median and mode fills with global fallbacks, range repair.

Group statistics are computed with a grouped aggregate (partial aggregation before the
shuffle) and joined back, instead of a window over the full rows: a window would hold every
row of a hot group in one task. A null group key never forms a group; its rows use the
global statistic, which is a single scalar. The statistics are stored before the join: where they are
few, Spark then broadcasts them and leaves the rows in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.operators.core import dimension_join
from parcelframe.session import materialise


def _stat(kind: str, c: Column) -> Column:
    if kind == "mean":
        return F.avg(c)
    if kind == "median":
        return F.median(c)
    raise ValueError(kind)


def global_stat(df: DataFrame, column, kind: str):
    """A single global statistic of the non-null values, as a Python scalar (None if no value)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(_stat(kind, c).alias("v")).first()["v"]


def group_stats(df: DataFrame, keys: list[str], columns: dict[str, Column], kind: str) -> DataFrame:
    """Per group (null keys excluded), the statistic of each named column expression."""
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    return (df.filter(not_null).groupBy(*keys)
              .agg(*[_stat(kind, expr).alias(f"_g_{name}") for name, expr in columns.items()]))


def fill_from_group(df: DataFrame, keys: list[str], columns: list[str], kind: str,
                    value_filter: dict[str, Column] | None = None, default=None,
                    flag_suffix: str | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with the group ``kind`` statistic, else the global one.

    ``value_filter`` restricts which values feed the statistics (e.g. only plausible rows);
    ``default`` is used when even the global statistic is missing.
    """
    value_filter = value_filter or {}
    exprs = {c: (F.when(value_filter[c], F.col(c)) if c in value_filter else F.col(c)) for c in columns}
    stats = materialise(df.sparkSession, group_stats(df, keys, exprs, kind))
    globals_ = df.agg(*[_stat(kind, e).alias(c) for c, e in exprs.items()]).first().asDict()
    out = dimension_join(df, stats, keys, "left")
    for c in columns:
        g = globals_.get(c)
        fallback = F.lit(default if g is None else g)
        filled = F.coalesce(F.col(c), F.col(f"_g_{c}"), fallback.cast("double"))
        if flag_suffix:
            out = out.withColumn(f"{c}{flag_suffix}", F.col(c).isNull())
        out = out.withColumn(c, filled)
    return out.drop(*[f"_g_{c}" for c in columns])


def mode_table(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Per group, the most frequent non-null value (ties: smallest value)."""
    counts = (df.filter(F.col(column).isNotNull())
                .groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(column).alias("v")))
    return counts.groupBy(*keys).agg(best.alias("_best")).select(*keys, F.col("_best.v").alias(f"_m_{column}"))


def fill_mode(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fill nulls with the group mode, else the global mode (both: count desc, value asc)."""
    out = df
    for c in columns:
        keyed = df
        for k in keys:
            keyed = keyed.filter(F.col(k).isNotNull())
        per_group = mode_table(keyed, keys, c)
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        top = counts.agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col(c).alias("v"))).alias("t")).first()["t"]
        global_mode = None if top is None else top["v"]
        out = dimension_join(out, per_group, keys, "left")
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(global_mode))).drop(f"_m_{c}")
    return out


def replace_out_of_range(df: DataFrame, keys: list[str], column: str, hi: float, lo: float | None = None,
                         flag: str | None = None) -> DataFrame:
    """Values above ``hi`` become the group median of plausible values (``lo`` <= v <= ``hi``),
    else the global median of plausible values; other values (nulls too) stay."""
    plausible = F.col(column) <= hi
    if lo is not None:
        plausible = plausible & (F.col(column) >= lo)
    stats = materialise(df.sparkSession, group_stats(df, keys, {column: F.when(plausible, F.col(column))}, "median"))
    g = df.agg(F.median(F.when(plausible, F.col(column))).alias("v")).first()["v"]
    out = dimension_join(df, stats, keys, "left")
    bad = F.coalesce(F.col(column) > hi, F.lit(False))
    if flag:
        out = out.withColumn(flag, bad)
    repl = F.coalesce(F.col(f"_g_{column}"), F.lit(g).cast("double"))
    return out.withColumn(column, F.when(bad, repl).otherwise(F.col(column))).drop(f"_g_{column}")
