"""Typing, filtering, de-duplication and rule-based cleaning of deal rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions import expr as X
from parcelframe.operators.core import count_if, pick_per_key

# Fields that identify one deal: region, lot, money, area and date.
DEDUP_KEYS = ["sggCd", "umdNm", "jibun", "deal_amount", "building_ar", "dealYear", "dealMonth", "dealDay"]
RAW_IDENTITY = ["sggCd", "umdNm", "jibun", "dealAmount", "buildingAr", "dealYear", "dealMonth", "dealDay"]
LOAD_ORDER = ["collected_at", "src_file", "item_pos"]

STRATA = "집합"
CORPORATE = "법인"

# Building uses and land uses that get one-hot indicator columns.
BUILDING_USES = ["제1종근린생활시설", "제2종근린생활시설", "업무시설", "판매시설", "숙박시설", "공장",
                 "오피스텔", "교육연구시설", "창고시설", "위락시설", "의료시설", "기타"]
LAND_USES = ["일반상업", "근린상업", "중심상업", "제1종일반주거", "제2종일반주거", "제3종일반주거",
             "준주거", "준공업", "일반공업", "계획관리", "자연녹지"]

# Deals that are not ordinary single-buyer sales of a regular building: share deals are marked
# in dealingGbn / buyer type, special-use buildings by their use.
SHARE_DEAL_MARKERS = ["지분"]
# Religious and burial buildings are no ordinary market goods.
SPECIAL_USES = ["종교시설", "묘지관련시설", "묘지 관련 시설"]


def drop_cancelled(df: DataFrame) -> DataFrame:
    """Remove deals cancelled after reporting (``cdealType == 'O'``); null and blank stay."""
    return df.filter(~F.col("cdealType").eqNullSafe("O"))


def with_typed_money_area(df: DataFrame) -> DataFrame:
    return (df.withColumn("deal_amount", X.money("dealAmount"))
              .withColumn("building_ar", X.number("buildingAr")))


def unusable() -> Column:
    """Amount or area did not parse."""
    return F.col("deal_amount").isNull() | F.col("building_ar").isNull()


def training_set(deals: DataFrame, without: Iterable[str] = ()) -> DataFrame:
    """Typed, usable, de-duplicated deal rows (first load wins per deal identity).

    Columns named in ``without`` may be left out. Where the load order ties, the columns decide one after the other,
    so only those after the last wanted one go: they can't change which values win.
    """
    typed = with_typed_money_area(drop_cancelled(deals)).filter(~unusable())
    deciding = [c for c in typed.columns if c not in DEDUP_KEYS and c not in LOAD_ORDER]
    while deciding and deciding[-1] in without:
        deciding.pop()
    deduped = pick_per_key(typed, DEDUP_KEYS, LOAD_ORDER,
                           columns=[c for c in typed.columns if c in deciding or c in LOAD_ORDER])
    return deduped.withColumn("deal_ym", X.deal_month(F.col("dealYear"), F.col("dealMonth")))


def quarantine(deals: DataFrame) -> DataFrame:
    """Rows dropped for an unparsable amount or area, with the reason."""
    typed = with_typed_money_area(drop_cancelled(deals))
    reason = (F.when(F.col("deal_amount").isNull(), F.lit("bad_amount"))
               .otherwise(F.lit("bad_area")))
    return typed.filter(unusable()).withColumn("reason", reason)


def training_counts(deals: DataFrame) -> DataFrame:
    """Report (step, n_rows): rows read, cancelled, unusable, before and after dedup."""
    typed = with_typed_money_area(deals)
    cancelled = F.col("cdealType").eqNullSafe("O")
    before = typed.agg(
        F.count(F.lit(1)).alias("read"),
        count_if(cancelled).alias("cancelled"),
        count_if(~cancelled & unusable()).alias("unusable"),
        count_if(~cancelled & ~unusable()).alias("before_dedup"),
    ).selectExpr("stack(4, 'read', read, 'cancelled', cancelled, 'unusable', unusable, "
                 "'before_dedup', before_dedup) as (step, n_rows)")
    after = training_set(deals).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("after_dedup").alias("step"), "n_rows")
    return before.unionByName(after)


def latest_versions(deals: DataFrame) -> DataFrame:
    """Per raw deal identity, the most recently collected version (cancellations included).

    Repeated identical rows collapse; the pick is a grouped max, so the result does not depend
    on row order and increments can be merged by applying the same rule to their union.
    """
    cols = [c for c in deals.columns if c not in RAW_IDENTITY]
    return pick_per_key(deals, RAW_IDENTITY, LOAD_ORDER, latest=True, columns=cols)


def live_versions(state: DataFrame) -> DataFrame:
    """Deals whose latest version is not cancelled."""
    return state.filter(~F.col("cdealType").eqNullSafe("O"))


def floor_text(c) -> Column:
    """Floor trimmed; blank, 'nan' in any case, 'None' and null become 'Unknown'."""
    t = X.trimmed(c)
    unknown = t.isNull() | (t == "") | (F.lower(t) == "nan") | (t == "None")
    return F.when(unknown, F.lit("Unknown")).otherwise(t)


def structure_class(floor_num, year) -> Column:
    """Ordered structure rule from floor count and build year."""
    f, y = X.col_of(floor_num), X.col_of(year)
    return (F.when(f >= 25, F.lit("철골철근콘크리트구조"))
             .when((y < 1990) & (f <= 3), F.lit("벽돌구조"))
             .when(y >= 1990, F.lit("철근콘크리트구조"))
             .otherwise(F.lit("철근콘크리트구조")))


def land_use_vl_default(land_use) -> Column:
    """Default floor-area ratio from land-use text by ordered substring rules (null reads 'nan')."""
    x = F.coalesce(X.col_of(land_use), F.lit("nan"))
    return (F.when(x.contains("1종") | ~x.contains("일반주거"), F.lit(150.0))
             .when(x.contains("2종"), F.lit(200.0))
             .when(x.contains("3종"), F.lit(250.0))
             .when(x.contains("준주거"), F.lit(400.0))
             .when(x.contains("상업"), F.lit(800.0))
             .otherwise(F.lit(220.0)))


def is_corporate(buyer="buyerGbn", seller="slerGbn") -> Column:
    return (F.coalesce(X.col_of(buyer) == CORPORATE, F.lit(False))
            | F.coalesce(X.col_of(seller) == CORPORATE, F.lit(False)))


def with_own_facts(items: DataFrame) -> DataFrame:
    """Build year, lot area and corporate flag as the deal itself states them, where ``items`` lacks the columns."""
    facts = {"build_year": X.integer("buildYear"), "plottage_ar": X.number("plottageAr"), "is_corporate_deal": is_corporate()}
    return items.withColumns({name: fact for name, fact in facts.items() if name not in items.columns})


def one_hot(df: DataFrame, column: str, values: list[str], prefix: str | None = None) -> DataFrame:
    """0/1 indicator per declared value; null and undeclared values are all zeros."""
    prefix = prefix or column
    return df.select("*", *[F.coalesce((F.col(column) == v).cast("int"), F.lit(0)).alias(f"{prefix}_{v}")
                            for v in values])


def engineered(training: DataFrame, with_one_hot: bool = True) -> DataFrame:
    """Building age, raw unit price, strata and corporate flags (and use indicators)."""
    built = X.integer("buildYear")
    age = F.col("dealYear").try_cast("int") - built
    out = (training
           .withColumn("age", F.when(built.isNotNull() & (age >= 0), age).otherwise(F.lit(0)))
           .withColumn("price_per_m2", F.when(F.col("building_ar") > 0,
                                              F.col("deal_amount") * 10000 / F.col("building_ar")))
           .withColumn("is_strata", F.coalesce(F.col("buildingType") == STRATA, F.lit(False)))
           .withColumn("is_corporate_deal", is_corporate()))
    if with_one_hot:
        out = one_hot(one_hot(out, "buildingUse", BUILDING_USES), "landUse", LAND_USES)
    return out


def drop_share_and_special(df: DataFrame, share_markers=None, special_uses=None) -> DataFrame:
    """Remove share deals (marker text in the dealing or party fields) and special-use buildings."""
    share_markers = SHARE_DEAL_MARKERS if share_markers is None else share_markers
    special_uses = SPECIAL_USES if special_uses is None else special_uses
    is_share = F.lit(False)
    for m in share_markers:
        for c in ("dealingGbn", "buyerGbn", "slerGbn"):
            is_share = is_share | F.coalesce(F.col(c).contains(m), F.lit(False))
    is_special = F.coalesce(F.col("buildingUse").isin(special_uses), F.lit(False))
    return df.filter(~is_share & ~is_special)
