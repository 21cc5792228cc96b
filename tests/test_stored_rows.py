"""Jobs derive their rows once, store them and go on from there; what a fit shuffles doesn't grow with the rows."""

import math

import pytest

from parcelframe.operators import impute
from parcelframe.plans import cleaning, register, spatial


def only_stored(df):
    files = df.inputFiles()
    return bool(files) and all("/rows-" in f for f in files)


def test_few_group_statistics_leave_the_rows_in_place(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), (None, None)], "g string, v double")
    filled = impute.fill_from_group(rows, ["g"], ["v"], "mean")
    assert "BroadcastHashJoin" in filled._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.v for r in filled.collect()) == [1.0, 2.0, 2.0, 3.0]


DEALS = [("f", 1, "u", "x", 10.0, 5.0, 1.0, "tower", "road 1"), ("f", 2, "u", "x", 20.0, None, None, "tower", "road 1"),
         ("f", 3, "u", "x", 30.0, None, None, None, None)]
DEAL = ("src_file string, item_pos int, umdNm string, buildingUse string, building_ar double, pubuse_ar double, "
        "parking_count double, building_name string, road_address string")


def test_back_solve_derives_its_rows_once(spark, monkeypatch):
    monkeypatch.setattr(register, "masked_rows", lambda *_: spark.createDataFrame(DEALS, DEAL))
    solved = register.backsolved_rows(spark, "")
    assert only_stored(solved)
    assert {r.item_pos: (r.pubuse_ar, r.parking) for r in solved.collect()} == {1: (5.0, 1.0), 2: (10.0, 2.0), 3: (15.0, 3.0)}


def test_cleaning_derives_its_rows_once(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "prepared_rows", lambda *_: spark.createDataFrame(DEALS, DEAL))
    filled = cleaning.filled_rows(spark, "")
    assert only_stored(filled)
    assert {r.item_pos: r.pubuse_ar for r in filled.collect()}[2] == 5.0


def test_hotspot_distances_join_the_rows_once(spark):
    deals = [("f", 1, "a", 37.5, 127.0), ("f", 1, "a", 37.6, 127.0), ("f", 2, "a", None, 127.0), ("f", 3, None, 37.5, 127.0), ("f", 4, "b", 37.5, 127.0)]
    rows = spark.createDataFrame(deals, "src_file string, item_pos int, sggNm string, lat double, lng double")
    hotspots = spark.createDataFrame([("a", 37.5, 127.0)], "sggNm string, lat double, lng double")
    got = spatial.with_hotspot_distance(spark, rows, hotspots)
    away = 6371 * math.radians(0.1)
    found = sorted((r.item_pos, r.dist_to_closest_hotspot) for r in got.collect())
    assert [i for i, _ in found] == [1, 1, 2, 3, 4]
    assert [d for _, d in found] == pytest.approx([0, away, *[away / 2] * 3])
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_place_jobs_store_only_what_they_read(spark, odd):
    assert set(spatial.placed_rows(spark, odd).columns) == {
        "src_file", "item_pos", "sggCd", "sggNm", "umdNm", "dealYear", "dealMonth", "adjusted_price_per_m2", "lat", "lng", "fold"}


def test_cleaning_stores_no_unused_fields(spark, odd, monkeypatch):
    stored, store = [], cleaning.materialise
    monkeypatch.setattr(cleaning, "materialise", lambda spark, rows: stored.append(rows.columns) or store(spark, rows))
    assert cleaning.clean_deals(spark, odd).columns == cleaning.CLEAN_COLUMNS
    assert len(stored) == 3 and not any(cleaning.NOT_CLEANED & {*columns} for columns in stored)
