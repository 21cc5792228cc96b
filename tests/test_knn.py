"""Price surface against a comparison of all pairs, on made-up points: a crowd, an island and one busy place."""

import math

import numpy as np
import pytest

from parcelframe.operators.spatial import knn_surface, within_reach


@pytest.mark.parametrize("part_points", [5_000, 30])
def test_surface_equals_all_pairs(spark, part_points):
    rng = np.random.default_rng(2)
    places = [*(37.5 + rng.normal(0, 1e-4, (250, 2))), *(35 + rng.random((80, 2)) * 3), *np.full((120, 2), 36.25), [33.1, 33.2]]
    rows = [(f"f{i % 7}", i, float(p[0]), float(p[1]), int(rng.integers(5)), float(i % 50)) for i, p in enumerate(places)]
    df = spark.createDataFrame(rows, "src_file string, item_pos int, lat double, lng double, fold int, target double")
    found = {(r.lat, r.lng, r.fold): r.knn_value for r in knn_surface(spark, df, part_points=part_points).collect()}
    assert len(found) == len({r[2:5] for r in rows})
    for (lat, lng, fold), value in found.items():
        near = sorted((math.sqrt((r[2] - lat) ** 2 + (r[3] - lng) ** 2), r[0], r[1], r[5]) for r in rows if r[4] != fold)[:15]
        same = [t for d, _, _, t in near if d == 0]
        expected = sum(same) / len(same) if same else sum(t / d for d, _, _, t in near) / sum(1 / d for d, *_ in near)
        assert value == pytest.approx(expected, rel=1e-9)
    alone = knn_surface(spark, df.where("fold = 1"), part_points=part_points).collect()
    assert alone and all(r.knn_value is None for r in alone)
    assert knn_surface(spark, df.where("false")).count() == 0


def test_points_look_only_at_parts_within_reach():
    boxes = np.array([[1, 0, 2, 1, 3], [2, 0, 9, 1, 10], [3, 5, 0, 6, 1]], dtype=float)
    lat, lng = np.array([0.2, 0.8]), np.array([0.1, 1.0])
    assert within_reach(boxes, lat, lng, np.array([0.5, 1.0]))[:, 0].tolist() == [1]
    assert len(within_reach(boxes, lat, lng, np.array([0.5, np.inf]))) == 3
