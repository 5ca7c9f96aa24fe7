"""Text quality by positive-unlabelled learning.

The classifier sees documents trusted to be good and unlabelled ones, never a
bad example. It minimises the non-negative unbiased risk: the risk of calling
unlabelled text bad, less the share that the good documents in it explain, and
never below zero. That share, the class prior, is estimated from the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tripflow.llm import frames
from tripflow.llm.shingles import document_words, gram_hashes, utf8_buffer

#: Kinds of bytes: 0 other marks, 1 a-z, 2 A-Z, 3 digits, 4 space, 5 line ends, 6 sentence marks, 7 beyond ASCII.
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in ((1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58)), (4, (9, 32)), (5, (10, 13)), (6, b".,;:!?'\""), (7, range(128, 256))):
    _KIND[list(_bytes)] = _kind


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float


def text_features(texts: pa.Array) -> np.ndarray:
    """Shape of each text: kinds of characters, lengths, and how much repeats."""
    raw, offsets = utf8_buffer(texts)
    out = np.zeros((len(texts), 16))
    for i, words, starts, ends in document_words(texts):
        own = raw[offsets[i]:offsets[i + 1]]
        kinds = np.bincount(_KIND[own], minlength=8)
        n = max(len(words), 1)
        lengths = ends - starts
        pairs = gram_hashes(words, 2)
        lines = np.diff(np.flatnonzero(np.concatenate([[True], own == 10, [True]])))
        out[i] = (*np.sqrt(kinds / max(len(own), 1)), np.log1p(len(words)), lengths.mean() if len(words) else 0, lengths.std() if len(words) else 0,
                  len(np.unique(words)) / n, len(np.unique(pairs)) / n, np.count_nonzero(lengths == 1) / n,
                  np.log1p(lines.mean()), kinds[6] / n)
    return out


def _expand(x: np.ndarray) -> np.ndarray:
    """Features, their products and a constant."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), x, np.clip(x[:, i] * x[:, j], -9, 9)])


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.03, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the non-negative risk under the logistic loss."""
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for t in range(1, steps + 1):
        p, u = sigmoid(good @ w), sigmoid(mixed @ w)
        called_good = -prior * good.T @ (1 - p) / len(good)
        called_bad = mixed.T @ u / len(mixed) - prior * good.T @ p / len(good)
        bad_risk = np.log1p(np.exp(np.clip(mixed @ w, -30, 30))).mean() - prior * np.log1p(np.exp(np.clip(good @ w, -30, 30))).mean()
        # a negative risk of bad texts is overfitting: step back from it
        gradient = (called_good + called_bad if bad_risk >= 0 else -called_bad) + ridge * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the mixed, from scores of both.

    A range of scores holds at least the prior times its share of good texts, so
    the smallest ratio over ranges that hold a good part of them bounds it.
    """
    cuts = np.quantile(good, np.linspace(0.1, 0.7, 25))
    ratio = [(mixed >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(ratio), 0.05, 0.99))


def train(good: list[str], mixed: list[str]) -> QualityModel:
    """Fit on trusted good texts and unlabelled ones; without either, all texts later score 0.5."""
    if not good or not mixed:
        return QualityModel(np.zeros(16), np.ones(16), np.zeros(153), 0.5)
    a, b = text_features(pa.array(good)), text_features(pa.array(mixed))
    mean, scale = b.mean(0), b.std(0) + 1e-6
    a, b = (_expand(np.clip((x - mean) / scale, -5, 5)) for x in (a, b))
    first = _fit(a, b, 0.5)
    prior = estimate_prior(a @ first, b @ first)
    return QualityModel(mean, scale, _fit(a, b, prior), prior)


def score(model: QualityModel, texts: pa.Array) -> np.ndarray:
    x = _expand(np.clip((text_features(texts) - model.mean) / model.scale, -5, 5))
    return 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))


def score_column(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the quality of the text, from 0 to 1.

    A null text scores as an empty one; a column already called ``name`` is replaced.
    """
    frames.prepare(docs.sparkSession)
    docs = docs.drop(name)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(model, batch.column(names.index(text_col))))], names=[*names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
