"""Keys, weights and features of the model jobs, on small rows made up for the tests."""

import math

import pytest

from parcelframe.operators import clean, encode
from parcelframe.operators.core import latitude_key
from parcelframe.sources.tables import DEAL_ITEM_FIELDS


def test_rows_without_a_point_get_keys_of_their_own(spark):
    rows = [(1, 37.5, 127.0), (2, None, None), (3, None, 127.0), (4, 37.5, None)]
    keys = [r[0] for r in spark.createDataFrame(rows, "id long, lat double, lng double").orderBy("id").select(latitude_key(["id"])).collect()]
    assert keys[0] == 37.5
    assert min(keys[1:]) >= 1000 and len(set(keys)) == 4


def test_new_deals_keep_the_facts_they_state(spark):
    rows = [("1999", " 120.5 ", "법인", "개인"), ("", "3F", None, None)]
    items = spark.createDataFrame(rows, "buildYear string, plottageAr string, buyerGbn string, slerGbn string")
    got = [tuple(r) for r in clean.with_own_facts(items).select("build_year", "plottage_ar", "is_corporate_deal").collect()]
    assert got == [(1999, 120.5, True), (None, None, False)]


def test_columns_left_out_do_not_change_which_deal_stays(spark):
    fields = [*DEAL_ITEM_FIELDS, "collected_at", "src_file", "item_pos"]
    same = dict.fromkeys(fields, "1") | {"cdealType": None}
    rows = [same | {"floor": floor, "landUse": use, "estateAgentSggNm": agent}
            for floor, use, agent in [("3", "b", "x"), ("3", "a", "z"), ("4", "a", "a")]]
    deals = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))
    whole, part = clean.training_set(deals), clean.training_set(deals, without=["floor", "estateAgentSggNm"])
    assert "estateAgentSggNm" not in part.columns and set(part.columns) < set(whole.columns)
    assert [tuple(r) for r in part.collect()] == [tuple(r) for r in whole.select(*part.columns).collect()]
    assert part.first().landUse == "a" and part.first().floor == "3"
