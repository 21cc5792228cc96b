"""A quality classifier over document statistics.

Random Fourier features approximate a Gaussian kernel, ridge regression on them gives a raw score,
and isotonic regression turns it into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts, stored
from parcelframe.llm.labelled import held_out, labelled_sample

SAMPLE_ROWS = 40_000
FEATURES = 400
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")


def statistics(text: str | None) -> list[float]:
    """Size, letter case, symbols, word and line shape, and repetition of a text."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, w = max(len(text), 1), max(len(words), 1)
    distinct = set(words)
    symbols = len(_SYMBOLS.findall(text))
    upper = sum(map(str.isupper, words))
    marked = sum(not word[-1].isalnum() and word[-1] not in ".,;:" for word in words)
    full = [line for line in lines if line]
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / w, symbols / n, upper / w, marked / w,
            text.count(".") / w, text.count(",") / w, sum(map(text.count, "0123456789")) / n,
            len(distinct) / w, np.log1p(len(lines)), 1 - len(set(full)) / max(len(full), 1),
            np.log1p(n / len(lines)), max(map(len, words), default=0) / 20,
            sum(map(len, distinct)) / max(len(distinct), 1) / 10]


@dataclass
class QualityModel:
    """Scaling of the statistics, the random features, their weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.column_stack([np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases), np.ones(len(z))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.steps, self.levels)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing levels closest to the labels: (mean raw score, level) of each pool."""
    pools: list[list[float]] = []
    for r, y in zip(raw[order := np.argsort(raw, kind="stable")].tolist(), label[order].tolist()):
        pools.append([r, y, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            r1, y1, n1 = pools.pop()
            pools[-1] = [pools[-1][0] + r1, pools[-1][1] + y1, pools[-1][2] + n1]
    r, y, n = np.array(pools).T
    # Drawing small pools away from 0 and 1 must not change their order.
    return r / n, np.maximum.accumulate((y + 0.01) / (n + 0.02))


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality",
                sample_rows: int = SAMPLE_ROWS, features: int = FEATURES, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled training documents.

    Every partition adds up its part of the normal equations; only their sum, whose size depends on
    ``features`` alone, reaches the driver. One training fold is left out of them and calibrates the
    scores. Without any labelled document every text scores 0.5.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [statistics(t) for t in batch["text"]], "label": batch["label"], "fold": batch["fold"]})

    sample = stored(spark, labelled_sample(spark, docs, labels, label, sample_rows)
                    .mapInPandas(measure, "x array<double>, label int, fold int"), "statistics")
    size = len(statistics(""))
    moments = sample.select(*[f(F.col("x")[i]) for i in range(size) for f in (F.mean, F.stddev_pop)]).first()
    mean, scale = np.array([v or 0.0 for v in moments], dtype=float).reshape(size, 2).T
    rng = np.random.default_rng(3)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(size=(size, features)) / width,
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if len(batch):
                phi = model.features(np.array(batch["x"].tolist()))
                total += phi.T @ np.column_stack([phi, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"row": range(features + 1), "part": list(total)})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts["row"].iloc[:1], "part": [np.sum(parts["part"].tolist(), axis=0)]})

    equations = (sample.where("fold != 1").repartition(max(1, sample_rows // 10_000)).mapInPandas(add_up, "row int, part array<double>")
                 .groupBy("row").applyInPandas(merge, "row int, part array<double>").toPandas().sort_values("row"))
    checks = sample.where("fold = 1").toPandas()
    if not len(equations) or not len(checks):
        return model
    system = np.array(equations["part"].tolist())
    rows = system[-1, -2]
    model.weights = np.linalg.solve(system[:, :-1] + ridge * max(rows, 1) / features * np.eye(features + 1), system[:, -1])
    model.steps, model.levels = isotonic(model.raw(np.array(checks["x"].tolist())), checks["label"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row: how likely its text is a good one.

    A null text is scored as an empty one. Equal texts get equal scores; only the text is an input.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                x = np.array([statistics(t) for t in rows["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(model.score(x))], names=["doc_id", "score"])

    return (doc_texts(docs).mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
