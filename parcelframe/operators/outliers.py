"""Outlier trimming of unit prices by exact or approximate quantile bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.session import materialise

FEW_VALUES = 1_000_000  # values that one task may sort


def value_at(values: DataFrame, size: int, rank: int) -> float:
    """The value of the column ``v`` with ``rank`` smaller or equal ones before it, of ``size`` in all.

    Two approximate quantiles close in on the rank, and the rows below, at and between them are
    counted. The search goes on in the part that holds the rank, so the result is exact and no task
    gathers more than :data:`FEW_VALUES` values.
    """
    v = F.col("v")
    while size > FEW_VALUES:
        near = [min(1.0, max(0.0, rank / size + d)) for d in (-3e-4, 3e-4)]
        a, b = values.agg(F.percentile_approx("v", near, 10000)).first()[0]
        parts = [v < a, v == a, (v > a) & (v < b), (v == b) & (v > a), v > b]
        counts = values.agg(*[F.count_if(part) for part in parts]).first()
        for part, count, value in zip(parts, counts, (None, a, None, b, None)):
            if rank < count:
                break
            rank -= count
        if value is not None:
            return value
        values, size = values.where(part), count
    return values.agg(F.sort_array(F.collect_list("v"))[rank]).first()[0]


def exact_bounds(df: DataFrame, column: str, lo_q: float, hi_q: float) -> tuple:
    """Exact quantiles (linear interpolation at q*(n-1)) of the non-null values."""
    values = materialise(df.sparkSession, df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL"))
    size = values.count()
    if size <= FEW_VALUES:
        row = values.agg(F.percentile("v", lo_q).alias("lo"), F.percentile("v", hi_q).alias("hi")).first()
        return row["lo"], row["hi"]
    bounds = []
    for place in (lo_q * (size - 1), hi_q * (size - 1)):
        below, above = math.floor(place), math.ceil(place)
        low = value_at(values, size, below)
        bounds.append(low if above == below else (above - place) * low + (place - below) * value_at(values, size, above))
    return tuple(bounds)


def approx_bounds(df: DataFrame, column: str, lo_q: float, hi_q: float, accuracy: int = 10000) -> tuple:
    """Quantiles from a mergeable sketch: each bound is a data value whose rank is within
    n/accuracy of the exact rank; one pass, memory independent of n."""
    row = df.agg(F.percentile_approx(column, [lo_q, hi_q], accuracy).alias("b")).first()
    b = row["b"]
    return (None, None) if b is None else (b[0], b[1])


def keep_within(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows with lo <= value <= hi, and rows whose value is null."""
    if lo is None or hi is None:
        return df
    inside = (F.col(column) >= F.lit(lo)) & (F.col(column) <= F.lit(hi))
    return df.filter(F.col(column).isNull() | inside)


def quantile_trim(df: DataFrame, column: str = "adjusted_price_per_m2", lo_q: float = 0.02,
                  hi_q: float = 0.98, approximate: bool = False) -> tuple[DataFrame, dict]:
    lo, hi = (approx_bounds if approximate else exact_bounds)(df, column, lo_q, hi_q)
    return keep_within(df, column, lo, hi), {"lo": lo, "hi": hi}


def iqr_trim(df: DataFrame, column: str = "adjusted_price_per_m2", k: float = 1.5) -> tuple[DataFrame, dict]:
    q1, q3 = exact_bounds(df, column, 0.25, 0.75)
    if q1 is None:
        return df, {"lo": None, "hi": None}
    iqr = q3 - q1
    lo, hi = q1 - k * iqr, q3 + k * iqr
    return keep_within(df, column, lo, hi), {"lo": lo, "hi": hi}


def trim_report(before: DataFrame, after: DataFrame, bounds: dict) -> dict:
    return {**bounds, "removed": before.count() - after.count()}
