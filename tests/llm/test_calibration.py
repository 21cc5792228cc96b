"""Calibration steps of the quality score, on made-up labels."""

import numpy as np

from parcelframe.llm.quality import isotonic


def test_levels_never_fall():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 40))
        _, levels = isotonic(rng.normal(size=n), (rng.random(n) < rng.random()).astype(float))
        assert (np.diff(levels) >= 0).all() and levels.min() > 0 and levels.max() < 1
    assert (np.diff(isotonic(np.arange(101.0), np.array([0.0] + [0.0] * 99 + [1.0]))[1]) >= 0).all()
