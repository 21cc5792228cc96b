"""Exact quantiles of columns with more values than one task may sort."""

import pytest
from pyspark.sql import functions as F

from parcelframe.operators import outliers


@pytest.mark.parametrize("value", ["id * 7919 % 20011 / 7", "IF(id % 3 = 0, 1, 2)", "IF(id % 5 = 0, NULL, id % 400)"])
def test_exact_bounds_of_many_values(spark, monkeypatch, value):
    rows = spark.range(20000).select(F.expr(value).cast("double").alias("price"))
    expected = rows.agg(F.percentile("price", 0.02), F.percentile("price", 0.75)).first()
    monkeypatch.setattr(outliers, "FEW_VALUES", 50)
    monkeypatch.setattr(F, "percentile", None)
    assert outliers.exact_bounds(rows, "price", 0.02, 0.75) == pytest.approx(tuple(expected), rel=1e-12)
