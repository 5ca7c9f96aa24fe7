"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on the text of ordinary documents,
one on toxic passages. Most of a toxic document is ordinary text, so its toxic
passages are those that compress better with the text of other toxic documents
than with as much ordinary text. Each window of a document is compressed with the
ordinary dictionary alone and with both; the bytes saved by the toxic one are
its distance. A logistic curve over the largest savings, fitted on documents
that neither dictionary has seen, turns them into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tripflow.llm import frames
from tripflow.llm.shingles import document_words, mix, shingle_set

WINDOW_WORDS = 8
#: Words of a toxic passage.
PASSAGE_WORDS = 3
#: Size of the trained dictionaries.
ORDINARY_BYTES = 200_000
TOXIC_BYTES = 16_384
#: Text of a kind, spread over all its documents, that toxic passages are chosen by.
COMPARED_BYTES = 1_000_000
#: Documents that score at least this count as toxic.
THRESHOLD = 0.7
#: Opens every window and ends both dictionaries. zstandard stores a text as it is
#: if compression gains only a few bytes; with this, each byte saved shows.
_LEAD = b" <<< window of a text >>>"


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def lengths(dictionary: bytes) -> Callable[[Iterable[bytes]], np.ndarray]:
    """Gives the compressed length of each window under a dictionary."""
    content = dictionary + _LEAD
    params = zstandard.ZstdCompressionParameters.from_level(
        7, dict_size=len(content), source_size=100, min_match=5, write_content_size=False, write_checksum=False, write_dict_id=False)
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(compression_params=params, dict_data=shared).compress
    return lambda parts: np.array([len(compress(_LEAD + part)) for part in parts], np.int64)


class Savings:
    """Bytes that the toxic dictionary saves in each window of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._plain, self._both = lengths(ordinary), lengths(toxic + ordinary)

    def of(self, parts: list[bytes]) -> np.ndarray:
        return self._plain(parts) - self._both(parts)

    def __call__(self, text: str | None) -> np.ndarray:
        return self.of(windows(text))


def windows(text: str | None, size: int = WINDOW_WORDS, step: int = WINDOW_WORDS) -> list[bytes]:
    """Lower-cased runs of words that cover the whole text."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return [b" " + b" ".join(words[i:i + size]) for i in range(0, len(words), step)]


def features(savings: np.ndarray) -> np.ndarray:
    """The four largest savings and how many windows save much, set against the length."""
    top = np.zeros(4)
    largest = np.sort(savings)[::-1][:4]
    top[:len(largest)] = np.maximum(largest, 0)
    return np.array([1.0, *top / 4, math.log1p((savings >= 3).sum()), math.log1p((savings >= 5).sum()), math.log1p((savings >= 7).sum()),
                     math.log1p(len(savings)) / 4, savings.clip(0, 3).mean() if len(savings) else 0.0])


def without_copies(texts: list[str]) -> list[str]:
    """The texts without near-copies of earlier ones, which would compress each other.

    A text goes if one of four minhashes of its three-word shingles was seen before.
    """
    seeds = np.array([3, 5, 7, 11], np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, words, _, _ in document_words(pa.array(texts, pa.string())):
        if len(words):
            keys = set(enumerate(mix(shingle_set(words, 3)[None] ^ seeds).min(axis=1).tolist()))
            if seen.isdisjoint(keys):
                kept.append(texts[i])
            seen |= keys
    return kept


def _spread(parts: list[bytes], size: int) -> bytes:
    """About ``size`` bytes of the parts, taken evenly from all of them."""
    return b"".join(parts[::max(1, math.ceil(sum(map(len, parts)) / size))])


def toxic_passages(toxic: list[str], ordinary: list[str], saved: int = 2, rounds: int = 3) -> tuple[list[bytes], list[bytes]]:
    """Passages of the toxic texts that other toxic texts help to compress, and ordinary passages like them.

    The toxic texts are parted in two. A passage of one half stays if the other half
    saves at least ``saved`` bytes of it beside ordinary text. From then on only what
    has stayed of the other half is compared, so that chance likenesses drop out.
    """
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    base = _spread([w for t in ordinary for w in windows(t)], 2 * COMPARED_BYTES)
    halves = [[w for t in toxic[k::2] for w in windows(t, PASSAGE_WORDS, 1)] for k in (0, 1)]
    known = [_spread([w for t in toxic[k::2] for w in windows(t)], COMPARED_BYTES) for k in (0, 1)]
    for _ in range(rounds):
        halves = [[w for w, gain in zip(own, Savings(base, other).of(own)) if gain >= saved] for own, other in zip(halves, known[::-1])]
        known = [_spread(own, COMPARED_BYTES) if own else b"" for own in halves]
    found, base = halves[0] + halves[1], base[:ORDINARY_BYTES]
    usual = [w for t in ordinary for w in windows(t, PASSAGE_WORDS, PASSAGE_WORDS)]
    alike = [w for w, gain in zip(usual, Savings(base, b"".join(known)).of(usual)) if gain >= saved]
    beside = Savings(b"".join(alike)[:COMPARED_BYTES] + base, b"".join(known))
    return [w for w, gain in zip(found, beside.of(found)) if gain >= saved], alike


def _trained(size: int, samples: list[bytes]) -> bytes:
    """Dictionary content: what the training picks, and before it the samples it left out."""
    try:
        content = zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text for a training
        content = b""
    rest = b"".join(s for s, _ in reversed(Counter(samples).most_common()) if s not in content)
    return (rest[-(size - len(content)):] if size > len(content) else b"") + content


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * len(x) / 100 * np.eye(len(w)) + 1e-6 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * len(x) / 100 * w)
    return w


def best_cut(values: np.ndarray, y: np.ndarray, false_alarm: float = 6) -> float:
    """Where to part the two kinds: the middle of the gap with the least loss.

    A share of ordinary texts above it costs ``false_alarm`` times as much as the
    same share of toxic texts below it.
    """
    order = np.argsort(values)
    v, toxic = values[order], y[order] == 1
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    alarms = 1 - np.concatenate([[0], np.cumsum(~toxic)]) / max((~toxic).sum(), 1)
    edges = np.concatenate([[v[0] - 1], (v[1:] + v[:-1]) / 2, [v[-1] + 1]])
    apart = np.concatenate([[True], v[1:] > v[:-1], [True]])
    return float(edges[np.argmin(np.where(apart, missed + false_alarm * alarms, np.inf))])


def train(ordinary: list[str], toxic: list[str]) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, the curve from the rest.

    With no texts of one kind, every text later scores 0.
    """
    if not ordinary or not toxic:
        return ToxicityModel(b"", b"", ())
    def parts(texts):
        held = texts[::3] if len(texts) > 2 else texts
        return [t for i, t in enumerate(texts) if i % 3 or len(texts) <= 2], held
    (learn_o, test_o), (learn_t, test_t) = parts(ordinary), parts(toxic)
    passages, alike = toxic_passages(learn_t, learn_o)
    # ordinary passages that look toxic belong to the ordinary dictionary
    plain = _spread(alike, ORDINARY_BYTES // 2) + _trained(ORDINARY_BYTES, [w for t in learn_o for w in windows(t)[::3]])
    marked = _trained(TOXIC_BYTES, passages or [w for t in learn_t for w in windows(t)])
    savings = Savings(plain, marked)
    x = np.array([features(savings(t)) for t in (*test_o, *test_t)])
    y = np.repeat([0.0, 1.0], [len(test_o), len(test_t)])
    weights = logistic_fit(x, y)
    weights[0] += math.log(THRESHOLD / (1 - THRESHOLD)) - best_cut(x @ weights, y)
    return ToxicityModel(plain, marked, tuple(weights))


def score_column(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the toxicity of the text, from 0 to 1.

    Null and empty texts get the score of a text without any window. A column
    that is already called ``name`` is replaced.
    """
    frames.prepare(docs.sparkSession)
    docs = docs.drop(name)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model.ordinary, model.toxic) if model.weights else None
        for batch in batches:
            if savings:
                x = np.array([features(savings(t.as_py())) for t in batch.column(names.index(text_col))]).reshape(-1, len(model.weights))
                score = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            else:
                score = np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
