"""Jobs whose result has no plain SQL statement, checked against brute force in pandas / NumPy,
against exact counterparts, by invariants, or by held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from helpers import data_root
from parcelframe.operators import clean
from parcelframe.plans import deals, enrich, features, restore, spatial

KEY = ["src_file", "item_pos"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return str(data_root() / request.param)


def keys_of(pdf):
    return sorted(map(tuple, pdf[KEY].astype(str).values.tolist()))


def test_share_and_special_filter_matches_brute_force(spark, folder):
    training = deals.training_rows(spark, folder).toPandas()

    def keep(row):
        for m in clean.SHARE_DEAL_MARKERS:
            for c in ("dealingGbn", "buyerGbn", "slerGbn"):
                if isinstance(row[c], str) and m in row[c]:
                    return False
        return row["buildingUse"] not in clean.SPECIAL_USES

    expected = training[training.apply(keep, axis=1)] if len(training) else training
    got = deals.drop_share_and_special_deals(spark, folder).toPandas()
    assert keys_of(got) == keys_of(expected)


def _rank_bounds(values, v):
    """(number of values below v, number of values at or below v)."""
    return int((values < v).sum()), int((values <= v).sum())


def test_approx_trim_bounds_are_within_sketch_error(spark, folder):
    exact = features.quantile_price_trim(spark, folder).toPandas()
    approx = features.approx_price_trim(spark, folder).toPandas()
    base = features.base_rows(spark, folder).select(*KEY, features.PRICE).toPandas()
    prices = base[features.PRICE].dropna().to_numpy()
    if len(prices) == 0:
        assert len(approx) == len(base)
        return
    lo, hi = approx["lo"].iloc[0], approx["hi"].iloc[0]
    n, slack = len(prices), len(prices) / 10000 + 1
    for q, v in ((0.02, lo), (0.98, hi)):
        assert v in set(prices)
        below, at_or_below = _rank_bounds(prices, v)
        assert below - slack <= q * n <= at_or_below + slack
    inside = base[base[features.PRICE].isna() | ((base[features.PRICE] >= lo) & (base[features.PRICE] <= hi))]
    assert keys_of(approx) == keys_of(inside)
    assert abs(len(approx) - len(exact)) <= 2 * slack + 2


def test_approx_region_quantiles_counts_exact_and_ranks_close(spark, folder):
    got = features.approx_region_quantiles(spark, folder).toPandas()
    base = features.base_rows(spark, folder).select("sgg_key", features.PRICE).toPandas()
    base = base.dropna(subset=["sgg_key", features.PRICE])
    groups = {k: g[features.PRICE].to_numpy() for k, g in base.groupby("sgg_key")}
    assert sorted(got["sgg_key"]) == sorted(groups)
    for rec in got.itertuples(index=False):
        vals = groups[rec.sgg_key]
        assert rec.n == len(vals)
        for q, v in ((0.25, rec.q25), (0.5, rec.q50), (0.75, rec.q75)):
            below, at_or_below = _rank_bounds(vals, v)
            assert below - 1 <= q * len(vals) <= at_or_below + 1


def haversine_m(lat1, lng1, lat2, lng2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi, dl = p2 - p1, np.radians(lng2) - np.radians(lng1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * 6371000.0 * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def test_measured_features_cover_the_worklist(spark, folder):
    got = restore.measure_address_features(spark, folder, updated_at="2024-01-01 00:00:00").toPandas()
    todo = enrich.feature_worklist(spark, folder).toPandas()
    assert sorted(got["unique_key"]) == sorted(todo["unique_key"])
    assert set(got["status"]) <= {restore.SUCCESS, restore.FAILED_GEOCODE}
    failed = got[got["status"] == restore.FAILED_GEOCODE]
    assert failed[["bcRat", "vlRat", "cafe_count_200m", "dist_to_subway"]].isna().all().all()
    ok = got[got["status"] == restore.SUCCESS]
    assert (ok["cafe_count_200m"] >= 0).all()
    assert (ok["dist_to_subway"].dropna() <= restore.SUBWAY_RADIUS_M + 1e-6).all()


def _points_and_sites(seed):
    """Random points and sites in a small box, plus odd rows: a site exactly on a point,
    points on cell edges, duplicated sites, a far-away point and null coordinates."""
    rng = np.random.default_rng(seed)
    pts = pd.DataFrame({"address_key": [f"a{i}" for i in range(300)],
                        "lat": 37.5 + rng.random(300) * 0.02, "lng": 127.0 + rng.random(300) * 0.02})
    sites = pd.DataFrame({"poi_id": [f"p{i}" for i in range(200)],
                          "lat": 37.5 + rng.random(200) * 0.02, "lng": 127.0 + rng.random(200) * 0.02})
    odd_pts = pd.DataFrame({"address_key": ["edge0", "edge1", "far", "nolat"],
                            "lat": [37.5, 37.51, 10.0, None], "lng": [127.0, 127.01, 10.0, 127.0]})
    odd_sites = pd.DataFrame({"poi_id": ["same", "dup", "dup", "nocoord"],
                              "lat": [37.5, 37.5005, 37.5005, None], "lng": [127.0, 127.0005, 127.0005, None]})
    return pd.concat([pts, odd_pts], ignore_index=True), pd.concat([sites, odd_sites], ignore_index=True)


@pytest.mark.parametrize("radius", [200.0, 750.0])
def test_radius_search_matches_all_pairs(spark, radius):
    from parcelframe.operators import spatial as S

    pts, sites = _points_and_sites(int(radius))
    pdf, sdf = spark.createDataFrame(pts, "address_key string, lat double, lng double"), \
        spark.createDataFrame(sites, "poi_id string, lat double, lng double")
    counts = S.count_within(pdf.filter("lat IS NOT NULL AND lng IS NOT NULL"),
                            sdf.filter("lat IS NOT NULL AND lng IS NOT NULL"), radius, "poi_id").toPandas()
    nearest = S.nearest_within(pdf.filter("lat IS NOT NULL AND lng IS NOT NULL"),
                               sdf.filter("lat IS NOT NULL AND lng IS NOT NULL"), radius, "poi_id").toPandas()
    good_p, good_s = pts.dropna(), sites.dropna()
    d = haversine_m(good_p["lat"].to_numpy()[:, None], good_p["lng"].to_numpy()[:, None],
                    good_s["lat"].to_numpy()[None, :], good_s["lng"].to_numpy()[None, :])
    ids = good_s["poi_id"].to_numpy()
    want_n, want_near = {}, {}
    for i, key in enumerate(good_p["address_key"]):
        inside = d[i] <= radius
        want_n[key] = len(set(ids[inside]))
        if inside.any():
            best = min(zip(d[i][inside], ids[inside]))
            want_near[key] = best
    assert dict(zip(counts["address_key"], counts["n"])) == want_n
    got_near = {r.address_key: (r.dist, r.poi_id) for r in nearest.itertuples(index=False) if r.poi_id is not None}
    assert set(got_near) == set(want_near)
    for key, (dist, pid) in want_near.items():
        assert got_near[key][1] == pid
        assert abs(got_near[key][0] - dist) <= 1e-6 * max(1.0, dist)


def test_restored_rows_one_per_deal_and_consistent_with_backfill(spark, folder):
    training = deals.training_rows(spark, folder).toPandas()
    got = restore.restore_addresses(spark, folder).toPandas()
    assert keys_of(got) == keys_of(training)
    statuses = {restore.SUCCESS, restore.FAILED_GEOCODE, restore.FAILED_UMD_CD, restore.SKIPPED}
    assert set(got["status"]) <= statuses
    not_ok = got[got["status"] != restore.SUCCESS]
    assert not_ok[["building_name", "build_year", "parking_count", "pubuse_ar"]].isna().all().all()
    ok = got[got["status"] == restore.SUCCESS]
    assert ok["umd_cd"].notna().all() and ok["parking_count"].notna().all() and ok["pubuse_ar"].notna().all()
    back = restore.build_year_backfill(spark, folder).toPandas()
    filled = back[back["filled"]].merge(got, on=KEY, suffixes=("", "_r"))
    for rec in filled.itertuples(index=False):
        assert int(rec.build_year) == int(rec.build_year_r)


def test_building_fill_uses_deals_of_the_same_building_only(spark):
    from parcelframe.plans.cleaning import fill_from_building

    rows = [("a", 1, "tower", "road 1", 4.0), ("a", 2, "tower", "road 1", None), ("a", 3, "tower", "road 2", None),
            ("a", 4, None, "road 1", None), ("a", 5, None, None, 9.0), ("a", 6, None, None, None), ("a", 7, "tower", "road 1", 6.0)]
    df = spark.createDataFrame(rows, "src_file string, item_pos int, building_name string, road_address string, area double")
    filled = {r.item_pos: r.area for r in fill_from_building(df, ["area"]).collect()}
    assert filled == {1: 4.0, 2: 5.0, 3: None, 4: None, 5: 9.0, 6: None, 7: 6.0}
