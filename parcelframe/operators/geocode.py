"""Geocoding answers as tables: one answer per query, and the legal-dong fallback chain.

Collected geocoding answers arrive as raw JSON rows (several per query when a request was
retried). Resolving an address is then a chain of equi-joins from the address table to the
answer tables, each a shuffle join on the query text (broadcast by AQE only when small), so
no address ever waits on a per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators.core import latitude_key, pick_per_key
from parcelframe.sources import responses as R

# Legal-dong part used when neither geocoding nor reverse geocoding gives one.
DEFAULT_DONG = "10300"
LOT, ROAD, REVERSE, DEFAULT = "lot", "road", "reverse", "default"


def lot_query(sgg="sggNm", umd="umdNm", jibun="jibun") -> Column:
    """``{district} {sub-district} {lot}`` with the outer spaces trimmed."""
    parts = [F.coalesce(X.col_of(c), F.lit("")) for c in (sgg, umd, jibun)]
    return F.trim(F.concat_ws(" ", *parts))


def road_query(sgg="sggNm", road="road_address") -> Column:
    """The road address as the geocoder names it, ``{district} {road}``; null when the road
    address is missing, blank or the text 'nan'."""
    r = F.trim(X.col_of(road))
    usable = r.isNotNull() & (r != "") & (F.lower(r) != "nan")
    return F.when(usable, F.trim(F.concat_ws(" ", F.coalesce(X.col_of(sgg), F.lit("")), r)))


def address_answers(geo: DataFrame) -> DataFrame:
    """One answer per (kind, query) of the address and road geocoder.

    A query answered several times keeps an answer that found a document over one that did
    not (a throttled or empty retry does not undo a found address), then the latest fetch,
    then the larger query id. A grouped max, so repeats combine map-side.
    """
    parsed = R.parse_geocode(geo).join(geo.select("query_id", "fetched_at"), "query_id")
    cols = ["found", "umd_cd", "lat", "lng", "road_address"]
    return pick_per_key(parsed, ["kind", "query"], ["found", "fetched_at", "query_id"], latest=True,
                        columns=cols)


def reverse_answers(geo: DataFrame) -> DataFrame:
    """One reverse-geocoding answer per queried point, keyed by the numeric (lng, lat).

    The query text ``lng,lat`` is parsed to doubles, so the join to an address's coordinates
    compares numbers, not their printed form. An answer with a code beats one without.
    """
    parsed = R.parse_reverse_geocode(geo).join(geo.select("query_id", "fetched_at"), "query_id")
    parts = F.split(F.col("query"), ",")
    keyed = (parsed.withColumn("q_lng", X.number(F.get(parts, 0)))
                   .withColumn("q_lat", X.number(F.get(parts, 1)))
                   .withColumn("has_code", F.col("umd_cd").isNotNull())
                   .filter(F.col("q_lng").isNotNull() & F.col("q_lat").isNotNull()))
    return pick_per_key(keyed, ["q_lng", "q_lat"], ["has_code", "fetched_at", "query_id"], latest=True,
                        columns=["umd_cd"])


def resolve_legal_dong(addresses: DataFrame, geo: DataFrame, key: str = "address_key",
                       coords_from_answer: bool = False) -> DataFrame:
    """Legal-dong code (the 5 characters after the district code) of each address.

    ``addresses`` carries ``key``, ``lot_query``, ``road_query`` (may be null) and the
    address's existing ``lat``, ``lng`` (may be null). The chain:

    1. the lot-address answer, when it found a document, decides — its code may be null for
       a malformed ``b_code``, and then the road address is not tried;
    2. otherwise the road-address answer, when it found a document;
    3. while the code is still null, the reverse answer for the existing coordinates;
    4. otherwise ``DEFAULT_DONG``.

    Coordinates become the geocoded ones only when steps 1-2 gave a code, else stay the
    existing ones. ``coords_from_answer`` uses the lot answer's coordinates as the existing
    ones, for addresses that have none of their own yet.

    Returns ``key``, ``umd_cd``, ``source`` (lot / road / reverse / default), ``lat``, ``lng``,
    ``geocoded`` (a lot or road answer found the address) and ``road_address`` (from the lot
    answer).
    """
    answers = address_answers(geo)
    lot = answers.filter(F.col("kind") == "address").select(
        F.col("query").alias("lot_query"), F.col("found").alias("l_found"), F.col("umd_cd").alias("l_umd"),
        F.col("lat").alias("l_lat"), F.col("lng").alias("l_lng"), F.col("road_address").alias("l_road"))
    road = answers.filter(F.col("kind") == "road").select(
        F.col("query").alias("road_query"), F.col("found").alias("r_found"), F.col("umd_cd").alias("r_umd"),
        F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"))
    out = addresses.join(lot, "lot_query", "left").join(road, "road_query", "left")
    lot_hit = F.coalesce(F.col("l_found"), F.lit(False))
    road_hit = ~lot_hit & F.col("road_query").isNotNull() & F.coalesce(F.col("r_found"), F.lit(False))
    code = F.when(lot_hit, F.col("l_umd")).when(road_hit, F.col("r_umd"))
    geo_lat = F.when(lot_hit, F.col("l_lat")).otherwise(F.col("r_lat"))
    geo_lng = F.when(lot_hit, F.col("l_lng")).otherwise(F.col("r_lng"))
    own_lat, own_lng = F.col("lat"), F.col("lng")
    if coords_from_answer:
        own_lat = F.coalesce(own_lat, F.when(lot_hit, F.col("l_lat")))
        own_lng = F.coalesce(own_lng, F.when(lot_hit, F.col("l_lng")))
    out = (out.withColumn("_code", code)
              .withColumn("_lat", F.when(F.col("_code").isNotNull(), geo_lat).otherwise(own_lat))
              .withColumn("_lng", F.when(F.col("_code").isNotNull(), geo_lng).otherwise(own_lng))
              .withColumn("_geocoded", lot_hit | road_hit)
              .withColumn("_road", F.when(lot_hit, F.col("l_road")))
              .withColumn("q_lat", F.when(F.col("_code").isNull(), own_lat))
              .withColumn("q_lng", F.when(F.col("_code").isNull(), own_lng)))
    rev = reverse_answers(geo).select("q_lng", "q_lat", F.col("umd_cd").alias("v_umd"))
    out = out.withColumn("q_lat", latitude_key([key], "q_lat", "q_lng")).join(rev, ["q_lng", "q_lat"], "left")
    source = (F.when(F.col("_code").isNotNull() & lot_hit, F.lit(LOT))
               .when(F.col("_code").isNotNull(), F.lit(ROAD))
               .when(F.col("v_umd").isNotNull(), F.lit(REVERSE))
               .otherwise(F.lit(DEFAULT)))
    return out.select(
        key, F.coalesce(F.col("_code"), F.col("v_umd"), F.lit(DEFAULT_DONG)).alias("umd_cd"),
        source.alias("source"), F.col("_lat").alias("lat"), F.col("_lng").alias("lng"),
        F.col("_geocoded").alias("geocoded"), F.col("_road").alias("road_address"))


def lot_geocode(addresses: DataFrame, geo: DataFrame) -> DataFrame:
    """The lot-address answer of each address (``lot_query`` column): ``found``, ``umd_cd``
    (null for a malformed code), ``lat``, ``lng``, ``road_address``; nulls when unanswered."""
    answers = address_answers(geo).filter(F.col("kind") == "address")
    lot = answers.select(F.col("query").alias("lot_query"), "found", "umd_cd", "lat", "lng", "road_address")
    return addresses.join(lot, "lot_query", "left").withColumn("found", F.coalesce(F.col("found"), F.lit(False)))
