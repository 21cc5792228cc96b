"""Comparable sales against a comparison of all pairs, on made-up deals."""

import random

import pytest

from parcelframe.operators.comparables import nearest_earlier


@pytest.mark.parametrize("part_rows", [1_000_000, 40])
def test_comparables_equal_all_pairs(spark, part_rows):
    rng, rows = random.Random(4), []
    for i in range(700):
        group = rng.choices(["hot", "small", "one size", None], [10, 2, 4, 1])[0]
        size = 84.5 if group == "one size" else rng.choice([rng.uniform(10, 200), round(rng.uniform(10, 60), 1), 33.004, 33.0])
        rows.append((f"f{i % 9}", i, group, rng.choice([None, *range(60)] if i % 13 == 0 else range(60)), size, float(i)))
    rows.append(("f0", 9999, "alone", 3, 5.0, 1.0))
    df = spark.createDataFrame(rows, "src_file string, item_pos int, place string, day int, size double, price double")
    expected = []
    for file, pos, group, day, size, _ in rows:
        others = sorted((round(abs(s - size), 2), -d, f, p, price) for f, p, g, d, s, price in rows
                        if group and g == group and None not in (d, day) and d < day)
        expected += [(file, pos, rank, f, p, gap, price) for rank, (gap, _, f, p, price) in enumerate(others[:5], 1)]
    found = sorted(map(tuple, nearest_earlier(spark, df, ["place"], 5, part_rows).collect()))
    assert found == sorted(expected)
    assert nearest_earlier(spark, df.where("false"), ["place"]).count() == 0
