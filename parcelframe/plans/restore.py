"""Address restoration jobs: legal-dong resolution, per-deal register facts, build-year
backfill and the measured external features written to the feature cache.

Every job works on distinct addresses first (one geocode and one register lookup per
address, however many deals share it) and joins the result back to the deals by key, so the
lookup work grows with the number of buildings, not of deals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators import cache, geocode, register, spatial
from parcelframe.operators.core import pick_per_key
from parcelframe.plans.deals import training_rows
from parcelframe.plans.enrich import feature_cache_upsert_job
from parcelframe.plans.spatial import CAFE, CAFE_RADIUS_M, SUBWAY, SUBWAY_RADIUS_M, subway_line_counts
from parcelframe.sources.tables import Tables

KEY = ["src_file", "item_pos"]
SUCCESS, FAILED_GEOCODE, FAILED_UMD_CD, SKIPPED = "SUCCESS", "FAILED_GEOCODE", "FAILED_UMD_CD", "SKIPPED"
RESTORE_COLUMNS = ["src_file", "item_pos", "address_key", "status", "umd_cd", "lat", "lng", "road_address",
                   "building_name", "main_purpose", "build_year", "plottage_ar", "parking_count", "pubuse_ar"]


# ---- legal-dong resolution for cached addresses ---------------------------------------------


def cache_addresses(address_cache: DataFrame) -> DataFrame:
    """Current register-cache entry per key, split into its parts, with both geocoding queries."""
    cur = cache.current_registers(address_cache)
    parts = F.split(F.col("address_key"), "_", 3)
    return cur.select("address_key", F.get(parts, 0).alias("sggNm"), F.get(parts, 1).alias("umdNm"),
                      F.get(parts, 2).alias("jibun"), "lat", "lng", "road_address")


def geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal-dong code of every cached address through lot, road and reverse geocoding, with a default."""
    t = Tables(spark, data_dir)
    addr = cache_addresses(t.address_cache)
    addr = (addr.withColumn("lot_query", geocode.lot_query())
                .withColumn("road_query", geocode.road_query()))
    resolved = geocode.resolve_legal_dong(addr.select("address_key", "lot_query", "road_query", "lat", "lng"),
                                          t.geo_responses)
    return (addr.select("address_key", "lot_query", "road_query").join(resolved, "address_key")
                .select("address_key", "lot_query", "road_query", "umd_cd", "source", "lat", "lng"))


# ---- per-deal register facts ---------------------------------------------------------------


def deal_addresses(training: DataFrame) -> DataFrame:
    """Distinct restorable addresses of the deals: district code and name, sub-district and lot
    all present (a deal missing one keeps its own values), with the lot query and lot parts."""
    usable = ~X.is_blank("sggNm") & ~X.is_blank("umdNm") & ~X.is_blank("jibun")
    main, sub = register.lot_parts("jibun")
    return (training.filter(usable)
                    .select("sggCd", "sggNm", "umdNm", "jibun").distinct()
                    .withColumn("address_key", cache.address_key())
                    .withColumn("lot_query", geocode.lot_query())
                    .withColumn("bun", main).withColumn("ji", sub))


def first_titles(titles: DataFrame) -> DataFrame:
    """Per lot, the first register title (smallest pos, then title_pk) with its typed facts."""
    typed = register.title_fields(titles)
    cols = ["title_pk", "bldNm", "mainPurpsCdNm", "build_year", "plat_area", "parking_total", "bc_rat", "vl_rat",
            "strct", "is_violation"]
    return pick_per_key(typed, register.LOT_KEYS, ["pos", "title_pk"], columns=cols)


def restored_addresses(addresses: DataFrame, geo: DataFrame, titles: DataFrame) -> DataFrame:
    """Geocode and first-title facts of each distinct address.

    No lot answer: FAILED_GEOCODE. An answer with a malformed code: FAILED_UMD_CD (its
    coordinates and road address are still kept). Otherwise SUCCESS with the title at
    (district code, legal dong, main lot, sub lot): name, main purpose, build year from the
    approval date, lot area, parking total — 0 parking when the lot has no title.
    """
    geo_rows = geocode.lot_geocode(addresses, geo)
    status = (F.when(~F.col("found"), F.lit(FAILED_GEOCODE)).when(F.col("umd_cd").isNull(), F.lit(FAILED_UMD_CD))
               .otherwise(F.lit(SUCCESS)))
    geo_rows = (geo_rows.withColumn("status", status)
                        .withColumn("sigunguCd", F.col("sggCd")).withColumn("bjdongCd", F.col("umd_cd")))
    joined = geo_rows.join(first_titles(titles), register.LOT_KEYS, "left")
    ok = F.col("status") == SUCCESS
    return joined.select(
        "sggCd", "sggNm", "umdNm", "jibun", "address_key", "status", "umd_cd", "lat", "lng", "road_address",
        "bun", "ji",
        F.when(ok, F.col("bldNm")).alias("building_name"), F.when(ok, F.col("mainPurpsCdNm")).alias("main_purpose"),
        F.when(ok, F.col("build_year")).alias("build_year"), F.when(ok, F.col("plat_area")).alias("plottage_ar"),
        F.when(ok, F.coalesce(F.col("parking_total"), F.lit(0))).cast("int").alias("parking_count"))


def unit_floor(c="floor") -> Column:
    """A deal floor as the register writes it: a number as its integer text ('5.0' -> '5'),
    other text with '.0' removed and trimmed."""
    n = X.number(c)
    return F.coalesce(n.cast("int").cast("string"), F.trim(F.replace(X.col_of(c), F.lit(".0"), F.lit(""))))


def restore_rows(spark: SparkSession, data_dir: str, training: DataFrame | None = None) -> DataFrame:
    """Every training deal (or those given) with its restored register facts (nulls where not restorable).

    Common area: strata deals with a floor and an area get the matched unit's common area on
    the geocoded legal dong (0.0 when no unit matches); other restored deals get 0.0.
    """
    t = Tables(spark, data_dir)
    training = training_rows(spark, data_dir) if training is None else training
    facts = restored_addresses(deal_addresses(training), t.geo_responses, t.register_titles)
    deals = training.withColumn("address_key", cache.address_key())
    rows = deals.join(facts.drop("sggNm", "umdNm", "jibun", "bun", "ji"), ["sggCd", "address_key"], "left")
    strata = ((F.col("buildingType") == register.STRATA) & ~X.is_blank("floor")
              & F.coalesce(F.col("building_ar") != 0, F.lit(False)))
    ok = F.col("status") == SUCCESS
    candidates = rows.filter(ok & strata).select(*KEY, "sggCd", "umd_cd", "jibun", "building_ar",
                                                 "buildingType", unit_floor().alias("floor"))
    areas = register.common_area_match(candidates, t.register_units, dong="umd_cd")
    rows = rows.join(areas.select(*KEY, F.col("pubuse_ar").alias("_pub")), KEY, "left")
    pubuse = F.when(ok, F.coalesce(F.col("_pub"), F.lit(0.0)))
    status = F.coalesce(F.col("status"), F.lit(SKIPPED))
    return rows.withColumn("pubuse_ar", pubuse).withColumn("status", status).drop("_pub")


def restore_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_rows(spark, data_dir).select(*RESTORE_COLUMNS)


def build_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals missing a build year (null, blank or '0') with the year from the register title.

    ``build_year`` is the title's approval year as text when one was restored, else the deal's
    own value; ``filled`` tells which.
    """
    t = Tables(spark, data_dir)
    training = training_rows(spark, data_dir).filter(cache.missing_build_year())
    facts = restored_addresses(deal_addresses(training), t.geo_responses, t.register_titles)
    deals = training.withColumn("address_key", cache.address_key())
    rows = deals.join(facts.select("sggCd", "address_key", "status", F.col("build_year").alias("_y")),
                      ["sggCd", "address_key"], "left")
    filled = F.col("_y").isNotNull()
    return rows.select(*KEY, "address_key", F.coalesce(F.col("status"), F.lit(SKIPPED)).alias("status"),
                       "buildYear", F.when(filled, F.col("_y").cast("string")).otherwise(F.col("buildYear"))
                       .alias("build_year"), filled.alias("filled"))


# ---- measured external features --------------------------------------------------------------


def pending_feature_addresses(training: DataFrame, feature_log: DataFrame) -> DataFrame:
    """Distinct feature keys of the deals without a SUCCESS cache entry, with the parts needed
    to look them up (the first spelling of the district name among the key's deals)."""
    todo = cache.feature_worklist(training, feature_log).select("unique_key")
    keyed = training.withColumn("unique_key", cache.unique_key()).filter(F.col("unique_key").isNotNull())
    parts = keyed.groupBy("unique_key").agg(F.min("sggCd").alias("sggCd"), F.min("sggNm").alias("sggNm"),
                                            F.min("umdNm").alias("umdNm"), F.min("jibun").alias("jibun"))
    main, sub = register.lot_parts("jibun")
    return (parts.join(todo, "unique_key", "left_semi")
                 .withColumn("lot_query", geocode.lot_query())
                 .withColumn("bun", main).withColumn("ji", sub))


def measured_features(addresses: DataFrame, geo: DataFrame, titles: DataFrame, pois: DataFrame,
                      updated_at: Column) -> DataFrame:
    """Feature-cache log rows for the given addresses.

    Legal dong by the geocode chain (coordinates of the lot answer stand in for the address's
    own), register ratios, structure and violation from the three-level title fallback, and
    from the points of interest: distance to the nearest subway POI within 5 km, the number of
    lines at that station, and cafes within 200 m. An address without coordinates is
    FAILED_GEOCODE with null features.
    """
    req = addresses.select("unique_key", "lot_query", F.lit(None).cast("string").alias("road_query"),
                           F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"))
    dong = geocode.resolve_legal_dong(req, geo, key="unique_key", coords_from_answer=True)
    rows = (addresses.join(dong.select("unique_key", "umd_cd", "lat", "lng"), "unique_key")
                     .withColumn("sigunguCd", F.col("sggCd")).withColumn("bjdongCd", F.col("umd_cd")))
    requests = rows.select(*register.LOT_KEYS).filter(F.col("bun").isNotNull()).distinct()
    chosen = register.fallback_titles(requests, titles)
    typed = register.title_fields(titles).select("title_pk", "bc_rat", "vl_rat", "strct", "is_violation")
    facts = chosen.join(typed, "title_pk", "left").drop("title_pk", "level")
    rows = (rows.join(facts, register.LOT_KEYS, "left")
                .select("unique_key", "lat", "lng", "bc_rat", "vl_rat", "strct", "is_violation"))
    located = rows.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("unique_key", "lat", "lng")
    subway = pois.filter(F.col("category") == SUBWAY)
    nearest = spatial.nearest_within(located, subway.select("poi_id", "lat", "lng"), SUBWAY_RADIUS_M, "poi_id",
                                     point_key="unique_key")
    lines = subway_line_counts(located, subway, point_key="unique_key")
    cafes = spatial.count_within(located, pois.filter(F.col("category") == CAFE).select("poi_id", "lat", "lng"),
                                 CAFE_RADIUS_M, "poi_id", point_key="unique_key", name="cafe_count_200m")
    out = (rows.join(nearest.select("unique_key", F.col("dist").alias("dist_to_subway")), "unique_key", "left")
               .join(lines, "unique_key", "left").join(cafes, "unique_key", "left"))
    ok = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    return out.select(
        "unique_key", F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED_GEOCODE)).alias("status"),
        F.when(ok, F.col("bc_rat")).alias("bcRat"), F.when(ok, F.col("vl_rat")).alias("vlRat"),
        F.when(ok, F.col("strct")).alias("strctCdNm"),
        F.when(ok, F.coalesce(F.col("is_violation"), F.lit(False))).alias("is_violation"),
        F.when(ok, F.col("dist_to_subway")).alias("dist_to_subway"),
        F.when(ok, F.col("subway_line_count")).cast("int").alias("subway_line_count"),
        F.when(ok, F.col("cafe_count_200m")).cast("int").alias("cafe_count_200m"),
        updated_at.cast("timestamp").alias("updated_at"))


def measured_rows(spark: SparkSession, data_dir: str, feature_log: DataFrame,
                  updated_at: str | None = None) -> DataFrame:
    """Measured rows for the deal addresses still pending in ``feature_log``."""
    t = Tables(spark, data_dir)
    pending = pending_feature_addresses(training_rows(spark, data_dir), feature_log)
    stamp = F.current_timestamp() if updated_at is None else F.lit(updated_at).cast("timestamp")
    return measured_features(pending, t.geo_responses, t.register_titles, t.pois, stamp)


def measure_address_features(spark: SparkSession, data_dir: str, updated_at: str | None = None) -> DataFrame:
    """New feature-cache log rows, one per deal address still pending in the feature cache."""
    return measured_rows(spark, data_dir, Tables(spark, data_dir).feature_cache, updated_at)


def measure_address_features_job(spark: SparkSession, data_dir: str, state_dir: str, version: int) -> DataFrame:
    """Measure the pending addresses, append the rows to the feature-cache log kept at
    ``state_dir`` and write the current cache as a new version.

    Version 0 starts from the collected cache log; a later version measures only what is still
    pending in the previous version's log, so a rerun after a stop redoes no finished address.
    """
    if version == 0:
        log = Tables(spark, data_dir).feature_cache
    else:
        log = spark.read.parquet(f"{state_dir}/log_v{version - 1}")
    new_rows = measured_rows(spark, data_dir, log)
    if version == 0:
        new_rows = log.select(*new_rows.columns).unionByName(new_rows)
    return feature_cache_upsert_job(spark, new_rows, state_dir, version)
