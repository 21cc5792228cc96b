"""Building-register facts: typed title fields, lot matching, title fallback and common areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions import expr as X
from parcelframe.operators.core import dimension_join

STRATA = "집합"
EXCLUSIVE = "1"
COMMON = "2"
# Violation flag spellings that mean "violating building".
VIOLATION_FLAGS = ["1", "Y", "y", "True"]
VIOLATION_WORD = "위반"
PARKING_FIELDS = ["indrAutoUtcnt", "indrMechUtcnt", "oudrAutoUtcnt", "oudrMechUtcnt"]
LOT_KEYS = ["sigunguCd", "bjdongCd", "bun", "ji"]


def pad4(c: Column) -> Column:
    """Left-pad with zeros to four characters; longer texts are kept whole."""
    return F.when(F.length(c) < 4, F.lpad(c, 4, "0")).otherwise(c)


def lot_parts(jibun="jibun") -> tuple[Column, Column]:
    """Main and sub lot number of a ``main`` or ``main-sub`` lot text (sub ``0000`` if absent).

    Blank or null lot texts give nulls, so they match no register record.
    """
    j = F.trim(X.col_of(jibun))
    parts = F.split(j, "-")
    main = F.when(j.isNotNull() & (j != ""), pad4(F.trim(F.get(parts, 0))))
    sub = F.when(main.isNotNull(), F.coalesce(pad4(F.trim(F.get(parts, 1))), F.lit("0000")))
    return main, sub


def is_integer_text(c: Column) -> Column:
    return F.trim(c).rlike(r"^[+-]?[0-9]+$")


def title_fields(titles: DataFrame) -> DataFrame:
    """Typed facts of each register title record."""
    apr = F.col("useAprDay")
    build_year = F.when((F.trim(apr) != "") & (F.length(apr) >= 4), F.substring(apr, 1, 4).try_cast("int"))
    empty = [F.col(c).isNull() | (F.col(c) == "") for c in PARKING_FIELDS]
    bad = None
    total = None
    for c, e in zip(PARKING_FIELDS, empty):
        b = ~e & ~is_integer_text(F.col(c))
        v = F.when(e, F.lit(0)).otherwise(F.trim(F.col(c)).try_cast("int"))
        bad = b if bad is None else bad | b
        total = v if total is None else total + v
    parking = F.when(bad, F.lit(0)).otherwise(total).cast("int")
    bc, vl = X.number("bcRat"), X.number("vlRat")
    violation = (F.coalesce(F.col("violBldYn").isin(VIOLATION_FLAGS), F.lit(False))
                 | F.coalesce(F.col("violBldMsg").contains(VIOLATION_WORD), F.lit(False)))
    return titles.select(
        "*",
        build_year.alias("build_year"),
        X.round_even(X.number("platArea"), 2).alias("plat_area"),
        parking.alias("parking_total"),
        F.when(bc > 0, bc).alias("bc_rat"),
        F.when(vl > 0, vl).alias("vl_rat"),
        F.when(F.trim(F.col("strctCdNm")) != "", F.col("strctCdNm")).alias("strct"),
        violation.alias("is_violation"),
    )


def _best_title(titles: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """Per key: the title with the smallest pos among those with both ratios > 0, else the
    smallest pos (ties: smaller title_pk) — one grouped min, no pairing of titles."""
    both = (X.number("bcRat") > 0) & (X.number("vlRat") > 0)
    rank = F.struct((~F.coalesce(both, F.lit(False))).alias("weak"), F.col("pos"), F.col("title_pk"))
    return titles.groupBy(*keys).agg(F.min(rank)["title_pk"].alias(alias))


def fallback_titles(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """One title per requested lot: exact lot, else sub-lot 0000, else any sub-lot of the main lot.

    Each level is a per-key best-title table (one grouped aggregate over the titles), joined
    to the requests by equality, so a main lot with many sub-lots never pairs every request
    with every title.
    """
    code = ["sigunguCd", "bjdongCd", "bun"]
    lvl1 = _best_title(titles, LOT_KEYS, "_t1")
    lvl2 = _best_title(titles.filter(F.col("ji") == "0000"), code, "_t2")
    lvl3 = _best_title(titles, code, "_t3")
    out = dimension_join(requests, lvl1, LOT_KEYS, "left")
    out = dimension_join(out, lvl2, code, "left")
    out = dimension_join(out, lvl3, code, "left")
    level = (F.when(F.col("_t1").isNotNull(), 1).when(F.col("_t2").isNotNull(), 2)
              .when(F.col("_t3").isNotNull(), 3))
    return (out.withColumn("level", level.cast("int"))
               .withColumn("title_pk", F.coalesce("_t1", "_t2", "_t3"))
               .drop("_t1", "_t2", "_t3"))


ITEM_TITLE_FIELDS = ["title_pk", "pos", "bldNm", "mainPurpsCdNm", "useAprDay", "platArea", *PARKING_FIELDS,
                     "bcRat", "vlRat", "strctCdNm", "violBldYn", "violBldMsg"]
ITEM_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in ITEM_TITLE_FIELDS]))


def unwrap_items(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One row per item of a register payload whose ``response.body.items.item`` is a single
    object, an array or empty: ``get_json_object`` yields the item text, and parsing that text
    as an array accepts both forms (an object becomes a one-element array)."""
    item_text = F.get_json_object(F.col(payload_col), "$.response.body.items.item")
    arr = F.from_json(item_text, ITEM_SCHEMA)
    return (payloads.select("*", F.posexplode(arr).alias("item_pos", "item"))
                    .select(*[c for c in payloads.columns if c != payload_col],
                            F.col("item_pos").cast("int"), "item.*"))


def common_area_match(deals: DataFrame, units: DataFrame, dong: str | None = None) -> DataFrame:
    """Per deal: the strata unit on the deal's lot and floor whose area is within 0.5 m2 of the
    deal area (smallest pos), and the sum of that unit's common areas (2 dp; 0.0 if none).

    The lot is (district code, main lot, sub lot); ``dong`` names a deal column holding the
    legal-dong code when the lot should be matched on it too.

    Units are matched by an equi-join on (district code, main lot, sub lot, floor, area bucket)
    plus the band predicate on area, so candidates are only near-area units of the same floor.
    """
    units = units.dropDuplicates(["mgmBldrgstPk", "pos"])
    main, sub = lot_parts("jibun")
    # Area buckets 0.5 m2 wide: a unit within 0.5 of the deal area lies in the deal's bucket or
    # a neighbouring one, so the band predicate only checks near candidates.
    lot = ["sigunguCd", "bun", "ji"] if dong is None else ["sigunguCd", "bjdongCd", "bun", "ji"]
    dong_col = [] if dong is None else [F.col(dong).alias("bjdongCd")]
    strata = (deals.filter(F.col("buildingType") == STRATA)
                   .select("src_file", "item_pos", F.col("sggCd").alias("sigunguCd"), *dong_col, main.alias("bun"),
                           sub.alias("ji"), F.trim(F.col("floor")).alias("flrNo"), "building_ar",
                           F.explode(F.array(*[F.floor(F.col("building_ar") / 0.5) + d for d in (-1, 0, 1)]))
                            .alias("bucket")))
    excl = (units.filter(F.col("exposPubuseGbCd") == EXCLUSIVE)
                 .select(*lot, "flrNo", "pos", "mgmBldrgstPk", X.number("area").alias("u_area"))
                 .withColumn("bucket", F.floor(F.col("u_area") / 0.5)))
    cand = (strata.join(excl, [*lot, "flrNo", "bucket"], "inner")
                  .filter(F.abs(F.col("u_area") - F.col("building_ar")) < 0.5))
    unit = (cand.groupBy("src_file", "item_pos")
                .agg(F.min(F.struct("pos", "mgmBldrgstPk"))["mgmBldrgstPk"].alias("unit_pk")))
    common = (units.filter(F.col("exposPubuseGbCd") == COMMON)
                   .groupBy(F.col("mgmBldrgstPk").alias("unit_pk"))
                   .agg(F.sum(X.number("area")).alias("_common")))
    matched = unit.join(common, "unit_pk", "left")
    base = deals.select("src_file", "item_pos")
    out = base.join(matched, ["src_file", "item_pos"], "left")
    return out.select("src_file", "item_pos", "unit_pk",
                      F.when(F.col("unit_pk").isNotNull(),
                             X.round_even(F.coalesce(F.col("_common"), F.lit(0.0)), 2))
                       .otherwise(F.lit(0.0)).alias("pubuse_ar"))
