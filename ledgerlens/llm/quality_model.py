"""Quality classifier: a factorisation machine over words, structure and length.

The score adds to a linear model the interactions of every two features, with
a weight that is the product of two short factors. The sum over all pairs is
computed in linear time: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import store

BUCKETS = 1024
FACTORS = 8
# Labelled documents the model is fitted on, at most.
SAMPLE = 8000

_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".!?",
    "pause": b",;:",
    "exclamation": b"!",
    "bar": b"|",
    "markup": b"<>{}[]\\/=_",
    "symbol": b"#*$%&@~^+",
    "space": b" \t",
    "other": bytes(range(128, 256)),
}
_CLASSES = np.array([[byte in group for group in _GROUPS.values()] for byte in range(256)], dtype=np.float64)
STRUCTURE = len(_GROUPS) + 7


def features(texts: list[str | None]) -> np.ndarray:
    """One row per text: shares of word hashes, then structure statistics and length."""
    rows = np.zeros((len(texts), BUCKETS + STRUCTURE), np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = (text or "").encode("utf-8", "replace")
        counts = Counter(data.lower().split())
        total = sum(counts.values())
        if total:
            at = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % BUCKETS
            hashed = np.bincount(at, np.fromiter(counts.values(), np.float64, len(counts)), BUCKETS)
            row[:BUCKETS] = hashed / np.sqrt((hashed**2).sum())
        lines = data.split(b"\n")
        shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(len(data), 1)
        row[BUCKETS:] = [
            *shares,
            np.log1p(len(data)),
            np.log1p(total),
            len(data) / (total + 1),
            len(counts) / (total + 1),
            max(counts.values(), default=0) / (total + 1),
            np.log1p(len(lines)),
            1 - len(set(lines)) / len(lines),
        ]
    return rows


class Machine(NamedTuple):
    """Weights of a factorisation machine over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(_raw((rows - self.mean) / self.scale, self.bias, self.weights, self.factors)[0], -30, 30)))


def _raw(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = x @ factors
    return bias + x @ weights + 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (factors**2).sum(axis=1)), sums


def fit(rows: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Fit by stochastic gradient descent with adaptive steps on the logistic loss.

    Without rows, the model scores every text 0.5; with one label only, near that label.
    """
    width = BUCKETS + STRUCTURE
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    if len(rows):
        mean[BUCKETS:], scale[BUCKETS:] = rows[:, BUCKETS:].mean(axis=0), rows[:, BUCKETS:].std(axis=0) * 3 + 1e-3
    random = np.random.default_rng(seed)
    parts = [np.zeros(1), np.zeros(width), random.normal(0, 0.01, (width, FACTORS))]
    moments, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    x_all = (rows - mean) / scale
    for _ in range(epochs if len(rows) else 0):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // 256)):
            x, step = x_all[chosen], step + 1
            raw, sums = _raw(x, parts[0][0], parts[1], parts[2])
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            slopes = [
                error.sum(keepdims=True),
                x.T @ error + decay * parts[1],
                x.T @ (error[:, None] * sums) - parts[2] * ((x**2).T @ error)[:, None] + decay * parts[2],
            ]
            for part, slope, moment, square in zip(parts, slopes, moments, squares, strict=True):
                moment += 0.1 * (slope - moment)
                square += 0.001 * (slope**2 - square)
                part -= rate * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Machine(mean, scale, float(parts[0][0]), parts[1].astype(np.float32), parts[2].astype(np.float32))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Machine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``usable`` says by ``id_col`` which ids may be learned from. Rows with a
    NULL id, label or text are left out.
    """
    rated = labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = store(rated.select(id_col, F.col(label_col).cast("double").alias("label")).orderBy(F.xxhash64(id_col), id_col, "label").limit(sample))

    @F.pandas_udf("binary")
    def featurise(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in features(list(texts))], dtype=object)

    # At most ``sample`` ids and labels are broadcast.
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), id_col).select(id_col, "label", featurise("text").alias("x")).orderBy(id_col, "x").limit(sample).collect()
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows], np.float32).reshape(len(rows), BUCKETS + STRUCTURE)
    return fit(x, np.array([r["label"] for r in rows], np.float64))


def with_score(docs: DataFrame, machine: Machine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) from the whole text; NULL counts as empty.

    A column named ``score`` in the input is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [machine.score(features(list(texts[at : at + 512]))) for at in range(0, len(texts), 512)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return docs.withColumn("score", score(text_col))
