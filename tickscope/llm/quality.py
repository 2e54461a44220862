"""Quality scores by kernel ridge regression over document statistics.

Each document is reduced to a few statistics of its characters, words and
lines. Random Fourier features of these approximate a Gaussian kernel, a ridge
regression on them is solved from normal equations that every partition sums
up for itself, and an isotonic curve fitted on other labelled documents turns
its output into a probability.

Results: null and empty texts have statistics of zero and are scored like any
other. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.labelled import labelled_documents

# Labelled documents used for fitting, per label.
TRAINING_ROWS_PER_LABEL = 15_000
# Random features, the kernel's width in standard deviations, and the ridge penalty a row.
FEATURES = 256
KERNEL_WIDTH = 4.0
PENALTY = 1e-4
# Steps of the scores among which the isotonic curve is fitted.
STEPS = 500
# Every so many labelled rows serve the isotonic curve instead of the regression.
CURVE_EVERY = 4

# Groups of bytes whose shares of the text are statistics.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!", b"?;:", b"|", b"#$%&*@^~+=", b"<>{}[]()/\\_", b"'\"-", bytes(range(128, 256)))


def document_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * (len(BYTE_GROUPS) + 8)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    words = raw.split()
    n = max(1, len(words))
    lines = raw.split(b"\n")
    capitals = sum(map(str.isupper, text)) / len(text)
    return [
        *(float(counts[list(g)].sum()) for g in BYTE_GROUPS),
        np.log1p(len(raw)),
        np.log1p(n),
        min(len(raw) / n, 100.0),
        len(set(words)) / n ** 0.9,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        float((counts * counts).sum()),
        capitals,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random directions, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve_at: np.ndarray
    curve: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.curve_at, self.curve)


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([document_statistics(t) for t in texts], float).reshape(len(texts), -1)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """A column of scores from 0 to 1; higher means more likely of good quality."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_statistics(texts)))

    return run(text)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1], last[2] = last[1] + w, last[2] + n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _summed(rows: DataFrame, part) -> np.ndarray:
    """Sum of the equally long vectors ``part`` makes of every partition's statistics."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(np.stack(batch["statistics"]), batch["label"].to_numpy(float), batch["weight"].to_numpy(float), batch["for_curve"].to_numpy(bool))
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    summed = rows.mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return summed.sort_values("at")["value"].to_numpy()


def fit_quality(documents: DataFrame, labels: DataFrame, scratch: str, per_label: int = TRAINING_ROWS_PER_LABEL, seed: int = 7) -> QualityModel | None:
    """Fit on at most about ``per_label`` labelled documents of each kind, weighted to their true shares.

    ``labels`` holds doc_id and quality (0 or 1); ``scratch`` is a new folder
    that all executors reach, for the statistics of the labelled documents.
    """
    statistics = F.pandas_udf(lambda texts: pd.Series(list(_statistics(texts))), "array<double>")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(CURVE_EVERY)) == 0
    chosen = labelled_documents(documents, labels, "quality", per_label)
    chosen.select(statistics("text").alias("statistics"), "label", "weight", for_curve.alias("for_curve")).write.parquet(scratch)
    rows = documents.sparkSession.read.parquet(scratch)

    moments = _summed(rows, lambda x, y, w, c: np.concatenate([[w.sum()], w @ x, w @ (x * x)]))
    if not len(moments):
        return None
    size = (len(moments) - 1) // 2
    mean = moments[1 : size + 1] / moments[0]
    scale = np.sqrt(np.maximum(moments[size + 1 :] / moments[0] - mean**2, 1e-8))
    random = np.random.default_rng(seed)
    model = QualityModel(mean, scale, random.normal(size=(size, FEATURES)) / KERNEL_WIDTH, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: np.ndarray) -> np.ndarray:
        z, y, w = model.features(x[~c]), y[~c], w[~c]
        return np.concatenate([[w.sum()], z.T @ (w * y), (z.T @ (w[:, None] * z)).ravel()])

    sums = _summed(rows, equations)
    width = FEATURES + 1
    gram = sums[width + 1 :].reshape(width, width) + PENALTY * max(sums[0], 1) * np.eye(width)
    model = QualityModel(model.mean, model.scale, model.directions, model.phases, np.linalg.solve(gram, sums[1 : width + 1]), model.curve_at, model.curve)
    edges = np.linspace(-0.5, 1.5, STEPS)

    def histogram(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: np.ndarray) -> np.ndarray:
        step = np.clip(np.searchsorted(edges, model.features(x) @ model.weights), 0, STEPS - 1)
        use = c if c.any() else ~c
        return np.concatenate([np.bincount(step[use], w[use], STEPS), np.bincount(step[use], (w * y)[use], STEPS)])

    counts = _summed(rows, histogram).reshape(2, STEPS)
    full = counts[0] > 0
    curve = isotonic(counts[1][full] / counts[0][full], counts[0][full])
    return QualityModel(model.mean, model.scale, model.directions, model.phases, model.weights, edges[full], np.clip(curve, 0, 1))
