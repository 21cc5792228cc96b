"""Lines at the nearest station, on points and stations made up for the test."""

from parcelframe.operators import spatial
from parcelframe.plans.spatial import subway_line_counts

STATIONS = [(1, "Oak역 1호선", "x > y > line 1", 37.500, 127.000), (2, "Oak역 2호선", "x > y > line 2", 37.501, 127.000),
            (3, "Oak역 2호선", "x > y > line 2", 37.502, 127.000), (4, "Elm역", None, 37.510, 127.000),
            (5, "Oak역 9호선", "x > y > line 9", 37.560, 127.000), (6, None, None, 35.000, 127.000), (7, "Fir역", "x", None, 127.0)]
POINTS = [("near", 37.4999, 127.0), ("elm", 37.5101, 127.0), ("far", 36.0, 127.0), ("unnamed", 35.0, 127.0), ("none", None, None)]


def frames(spark):
    return (spark.createDataFrame(POINTS, "address_key string, lat double, lng double"),
            spark.createDataFrame(STATIONS, "poi_id long, place_name string, category_name string, lat double, lng double"))


def test_lines_of_the_nearest_station_within_reach(spark):
    got = {r.address_key: r.subway_line_count for r in subway_line_counts(*frames(spark)).collect()}
    assert got == {"near": 2, "elm": 1, "far": None, "unnamed": None, "none": None}


def test_pairs_of_points_and_stations_stay_in_their_task(spark, monkeypatch):
    def pairs(*_, **__):
        raise AssertionError("all pairs within reach were built as rows")

    monkeypatch.setattr(spatial, "radius_candidates", pairs)
    assert subway_line_counts(*frames(spark)).count() == len(POINTS)
