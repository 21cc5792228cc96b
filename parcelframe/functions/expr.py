"""Null-safe column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
ANSI mode stays on: parsing uses ``try_cast`` / ``try_divide`` and yields null instead of
failing the job on a dirty value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Administrative-unit tokens removed from district names to build the join key, in the
# order they are removed (each token is removed wherever it occurs, not only as a suffix).
REGION_NAME_TOKENS = ["특별시", "광역시", "특별자치시", "특별자치도", "시", "군", "구"]

EARTH_RADIUS_M = 6371000.0
EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_CENTRE_KM = 6367.0


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\x0b\f\r\u00a0\u3000"
NUMBER = rf"^[{WHITE_SPACE}]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[{WHITE_SPACE}]*\z"


def trimmed(c) -> Column:
    """Text without the white space around it."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def number(c) -> Column:
    """Text trimmed of surrounding white space, as a double; null when it is not a finite decimal number.

    The pattern keeps out texts such as ``5d`` and ``3F``, which a cast would read as numbers. One search
    trims and checks the text.
    """
    value = F.regexp_extract(col_of(c), NUMBER, 1).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def money(c) -> Column:
    """Comma-formatted money text (units of 10,000 KRW) as a double; null when unparsable."""
    return number(F.replace(col_of(c), F.lit(","), F.lit("")))


def integer(c) -> Column:
    """Text trimmed of surrounding white space, as an int; null when not an integer."""
    return trimmed(c).try_cast("int")


def is_blank(c) -> Column:
    """Null, empty or only white space."""
    c = col_of(c)
    return c.isNull() | (trimmed(c) == "")


def round_even(c, digits: int = 2) -> Column:
    """Round half to even on the binary value after scaling, as NumPy's ``round`` does."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def region_key(c) -> Column:
    """District join key: remove the unit tokens in order, then every space."""
    out = reduce(lambda acc, tok: F.replace(acc, F.lit(tok), F.lit("")), REGION_NAME_TOKENS, col_of(c))
    return F.replace(out, F.lit(" "), F.lit(""))


def deal_month(year, month) -> Column:
    """``YYYY`` text followed by the month left-padded with 0 to two characters."""
    m = col_of(month)
    return F.concat(col_of(year), F.when(F.length(m) < 2, F.lpad(m, 2, "0")).otherwise(m))


def haversine(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dlat = p2 - p1
    dlng = F.radians(col_of(lng2)) - F.radians(col_of(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def hash_bucket(key_text, buckets: int) -> Column:
    """First 8 hex digits of the MD5 of ``key_text`` read as unsigned int, modulo ``buckets``.

    Depends only on the key, so it is stable under any partitioning, order or rerun.
    """
    h = F.conv(F.substring(F.md5(col_of(key_text)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(buckets)).cast("int")


def row_key_text(src_file="src_file", item_pos="item_pos") -> Column:
    return F.concat(col_of(src_file), F.lit(":"), col_of(item_pos).cast("string"))


def clip_upper(c, hi: float) -> Column:
    c = col_of(c)
    return F.when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def ensure_columns(df, types: dict):
    """Add absent columns as typed nulls (existing columns are left alone)."""
    for name, dtype in types.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df
