"""Generic relational building blocks: keyed picks, size-checked dimension joins, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: list[str], order: list, latest: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys`` (null equals null): the row with the smallest (or largest) ``order``.

    Expressed as a grouped ``min``/``max`` over a struct whose leading fields are the order
    columns, so Spark combines map-side before the shuffle and a hot key never has to be
    held whole by one task (unlike a ``row_number`` window). Order columns that are returned
    too are packed only once.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in keys]
    fields: dict[str, Column] = {}
    packed_as: dict[str, str] = {}
    for i, o in enumerate([*order, *payload]):
        if not isinstance(o, str):
            fields[f"_o{i}"] = o
        elif o not in packed_as:
            packed_as[o] = f"_o{i}"
            fields[f"_o{i}"] = F.col(o)
    packed = F.struct(*[c.alias(n) for n, c in fields.items()])
    agg = (F.max if latest else F.min)(packed).alias("_pick")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"_pick.{packed_as[c]}").alias(c) for c in payload])


def dimension_join(big: DataFrame, dim: DataFrame, on, how: str = "left",
                   bounded: bool = False) -> DataFrame:
    """Join a per-key statistics or dimension table onto a large table.

    ``bounded=True`` marks a table whose size is fixed by construction (a fixed dimension such
    as the station list); it is broadcast outright. Otherwise the size check is Spark's own:
    a derived table comes out of a shuffle, so AQE knows its exact size before planning the
    join and broadcasts it only when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
    beyond that the join stays a shuffle join (with skew-join splitting of hot keys).
    """
    if bounded:
        dim = F.broadcast(dim)
    return big.join(dim, on, how)


def latitude_key(row_key: list[str], lat: str = "lat", lng: str = "lng") -> Column:
    """Latitude as the key of a left join on coordinates.

    Rows without a point get values over 1,000, which match nothing and differ from row to row; as
    nulls they would all meet in one task.
    """
    spread = (F.pmod(F.xxhash64(*row_key), F.lit(1_000_000)) + 1000).cast("double")
    return F.when(F.col(lat).isNotNull() & F.col(lng).isNotNull(), F.col(lat)).otherwise(spread)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
