"""Personal data in texts: fixed patterns, and a character model for the rest.

E-mail addresses, IP addresses, card and phone numbers that fit their pattern
are always found. A bidirectional LSTM over character kinds, with a CRF over the
labels, adds what only looks like one of them, such as a card number with a
wrong check digit. It reads the surroundings of digits and @ signs, which every
one of these kinds has, in overlapping windows; each character keeps the scores
of the window it lies most central in, and one Viterbi pass over the whole
stretch decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.llm import frames

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# no digit before: a number is tried from its first digit only, so long ones take linear time
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9@]")


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that fits a pattern, by kind and place."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    if not _SIGNAL.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m.groups())]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# ---- character model

_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE = range(5)
_SIGNS = "@.-+()_%=\":/,#"
_INPUTS = 5 + len(_SIGNS)
WINDOW, STRIDE, HIDDEN = 64, 32, 16
_TAGS = len(KINDS) + 1


def char_kinds(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    table = np.full(128, _OTHER)
    table[97:123], table[65:91], table[48:58], table[[9, 10, 13, 32]] = _LOWER, _UPPER, _DIGIT, _SPACE
    for i, c in enumerate(_SIGNS):
        table[ord(c)] = 5 + i
    return np.where(codes < 128, table[np.minimum(codes, 127)], _LOWER)


def example(rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A made-up line of text for training, with the label of each character."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    letters = lambda a, b: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(a, b)))
    def item():
        kind = int(rng.integers(0, 12))
        if kind == 0:
            return 1, f"{letters(2, 9)}{rng.choice(['.', '_', ''])}{number(rng.integers(0, 3))}@{letters(2, 9)}{rng.choice(['', number(1)])}.{letters(2, 8)}{rng.choice(['', '.com'])}"
        if kind == 1:
            return 2, ".".join(str(x) for x in rng.integers(0, 256, 4))
        if kind == 2:
            n = number(16)
            return 3, rng.choice([n, " ".join(n[i:i + 4] for i in range(0, 16, 4)), "-".join(n[i:i + 4] for i in range(0, 16, 4))])
        if kind == 3:
            return 4, rng.choice([f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"+{number(2)} {number(3)} {number(7)}", f"({number(3)}) {number(3)}-{number(4)}"])
        # things that are none of these: years, versions, prices, hashes, keys
        return 0, rng.choice([number(4), f"{number(1)}.{number(1)}", f"{number(2)}.{number(2)}", rng.bytes(12).hex(), f"{letters(3, 8)}={rng.bytes(9).hex()}",
                              f"{letters(6, 9).upper()}{number(2)}{letters(5, 9).upper()}", f"{number(4)}-{number(2)}-{number(2)}", number(rng.integers(1, 9)), letters(3, 9)])
    text, tags = "", []
    while len(text) < WINDOW:
        for tag, part in ((0, " ".join(letters(1, 10) for _ in range(rng.integers(1, 4))) + " "), item(), (0, rng.choice([" ", ". ", ", ", "\n"]))):
            text += part
            tags += [tag] * len(part)
    start = int(rng.integers(0, len(text) - WINDOW + 1))
    return text[start:start + WINDOW], np.array(tags[start:start + WINDOW])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(w, u, b, kinds, backward):
    """Hidden states of one direction, and what the gradient needs."""
    rows, length = kinds.shape
    h, c = (np.zeros((rows, HIDDEN), np.float32) for _ in range(2))
    out, steps = np.zeros((rows, length, HIDDEN), np.float32), []
    for t in (range(length - 1, -1, -1) if backward else range(length)):
        z = w[kinds[:, t]] + h @ u + b
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = c, f * c + i * new
        steps.append((t, h, before, c, i, f, o, new))
        h = o * np.tanh(c)
        out[:, t] = h
    return out, steps


def _lstm_gradient(u, kinds, steps, d_out):
    dw, du, db = np.zeros((_INPUTS, 4 * HIDDEN)), np.zeros_like(u), np.zeros(4 * HIDDEN)
    dh, dc = (np.zeros((len(kinds), HIDDEN)) for _ in range(2))
    for t, h, before, c, i, f, o, new in reversed(steps):
        dh = dh + d_out[:, t]
        th = np.tanh(c)
        dc = dc + dh * o * (1 - th**2)
        dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - new**2)])
        np.add.at(dw, kinds[:, t], dz)
        du += h.T @ dz
        db += dz.sum(0)
        dh, dc = dz @ u.T, dc * f
    return dw, du, db


def _log_sum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_gradient(scores, moves, tags):
    """Gradient of the negative log-likelihood of the tags by label and move scores."""
    rows, length, k = scores.shape
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1][:, :, None] + moves[None], 1)
    for t in range(length - 2, -1, -1):
        back[:, t] = _log_sum(moves[None] + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
    total = _log_sum(ahead[:, -1], 1)
    d_scores = np.exp(ahead + back - total[:, None, None])
    d_scores[np.arange(rows)[:, None], np.arange(length)[None], tags] -= 1
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
    return d_scores, pairs


@cache
def train(steps: int = 200, rows: int = 48, rate: float = 0.01, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit the model on made-up lines with labelled spans; the same in every run."""
    rng = np.random.default_rng(seed)
    p = {f"{n}{d}": rng.normal(0, 0.3, s) for d in "fb" for n, s in (("w", (_INPUTS, 4 * HIDDEN)), ("u", (HIDDEN, 4 * HIDDEN)), ("b", 4 * HIDDEN))}
    p |= {"out": rng.normal(0, 0.3, (2 * HIDDEN, _TAGS)), "bias": np.zeros(_TAGS), "moves": np.eye(_TAGS)}
    m, v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        lines = [example(rng) for _ in range(rows)]
        kinds, tags = np.array([char_kinds(t) for t, _ in lines]), np.array([y for _, y in lines])
        (hf, sf), (hb, sb) = (_lstm(p["w" + d], p["u" + d], p["b" + d], kinds, d == "b") for d in "fb")
        h = np.concatenate([hf, hb], axis=2)
        d_scores, d_moves = _crf_gradient(h @ p["out"] + p["bias"], p["moves"], tags)
        dh = d_scores @ p["out"].T
        g = {"out": np.einsum("rth,rtk->hk", h, d_scores), "bias": d_scores.sum((0, 1)), "moves": d_moves}
        for d, s, part in (("f", sf, dh[..., :HIDDEN]), ("b", sb, dh[..., HIDDEN:])):
            g["w" + d], g["u" + d], g["b" + d] = _lstm_gradient(p["u" + d], kinds, s, part)
        for k in p:
            g[k] = np.clip(g[k] / rows, -1, 1)
            m[k], v[k] = 0.9 * m[k] + 0.1 * g[k], 0.99 * v[k] + 0.01 * g[k] ** 2
            p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    return {k: x.astype(np.float32) for k, x in p.items()}


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text within half a window of a digit or @ sign."""
    out: list[list[int]] = []
    for m in _SIGNAL.finditer(text):
        a, b = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def label_scores(model: dict[str, np.ndarray], kinds: list[np.ndarray], rows: int = 1024) -> list[np.ndarray]:
    """Scores of every label for each character, from overlapping windows."""
    places = [(i, s) for i, k in enumerate(kinds) for s in range(0, max(len(k) - STRIDE, 1), STRIDE)]
    out = [np.zeros((len(k), _TAGS), np.float32) for k in kinds]
    for start in range(0, len(places), rows):
        part = places[start:start + rows]
        x = np.full((len(part), WINDOW), _SPACE)
        for r, (i, s) in enumerate(part):
            own = kinds[i][s:s + WINDOW]
            x[r, :len(own)] = own
        h = np.concatenate([_lstm(model["w" + d], model["u" + d], model["b" + d], x, d == "b")[0] for d in "fb"], axis=2)
        scores = h @ model["out"] + model["bias"]
        for r, (i, s) in enumerate(part):
            # the first quarter of a later window was more central in the one before
            a = STRIDE // 2 if s else 0
            b = min(WINDOW, len(kinds[i]) - s)
            out[i][s + a:s + b] = scores[r, a:b]
    return out


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    best, came = scores[0], np.zeros(scores.shape, np.int64)
    for t in range(1, len(scores)):
        through = best[:, None] + moves
        came[t] = through.argmax(0)
        best = through.max(0) + scores[t]
    path = np.zeros(len(scores), np.int64)
    path[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = came[t, path[t]]
    return path


def model_spans(model: dict[str, np.ndarray], texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans that the character model finds in each text."""
    parts = [(i, a, b) for i, t in enumerate(texts) for a, b in stretches(t)]
    scores = label_scores(model, [char_kinds(texts[i][a:b]) for i, a, b in parts])
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, a, _), s in zip(parts, scores):
        if (s.argmax(1) == 0).all():
            continue
        tags = viterbi(s, model["moves"])
        edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
        for start, end in zip(edges, edges[1:]):
            own = texts[i][a + start:a + end]
            start, end = start + len(own) - len(own.lstrip()), end - len(own) + len(own.rstrip(" \n\t.,;:"))
            own = texts[i][a + start:a + end]
            # too few digits for the kind, or no @: the start of something else
            if tags[start if start < len(tags) else -1] and ("@" in own if tags[start] == 1 else len(_digits(own)) >= (0, 0, 4, 13, 8)[tags[start]]):
                out[i].append((int(tags[start]) - 1, a + start, a + end))
    return out


def find_spans(model: dict[str, np.ndarray], texts: list[str | None]) -> list[tuple[list, list]]:
    """For each text its pattern spans, and all spans; those never overlap a pattern's."""
    texts = [t or "" for t in texts]
    out = []
    for base, more in zip(map(pattern_spans, texts), model_spans(model, texts)):
        extra = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        out.append((base, sorted(base + extra)))
    return out


def _listed(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: dict | None = None) -> DataFrame:
    """Personal data in every text, one row for each input row.

    Returns the id column, the number of pattern spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` over their list, and
    ``spans``, the list with what the model added: ``kind:start:end`` in code
    points, by kind and place. A null text has none. Other columns are not read.
    """
    frames.prepare(docs.sparkSession)
    model = model or train()
    id_type = docs.schema[id_col].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in frames.slices_by_bytes(batch, "text", 16 << 20):
                found = find_spans(model, part.column("text").to_pylist())
                number = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
                digest = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("id"), *number, digest, pa.array([_listed(s) for _, s in found], pa.string())],
                                                 names=["id", *counts, "base_sha256", "spans"])

    schema = f"id {id_type}, {', '.join(c + ' long' for c in counts)}, base_sha256 string, spans string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def redact(docs: DataFrame, text_col: str = "text", model: dict | None = None) -> DataFrame:
    """The same rows with every span in the text replaced by its kind, as in ``[email]``.

    Spans that overlap are replaced as one, by the kind of the longest. Null texts stay null.
    """
    frames.prepare(docs.sparkSession)
    model, names = model or train(), docs.columns
    at = names.index(text_col)

    def clean(text: str | None, spans) -> str | None:
        stretches: list[tuple[int, int, tuple[int, int]]] = []
        for kind, start, end in sorted(spans, key=lambda s: s[1]):
            longest = end - start, -kind
            if stretches and start < stretches[-1][1]:
                start, before, other = stretches.pop()
                end, longest = max(end, before), max(longest, other)
            stretches.append((start, end, longest))
        for start, end, (_, kind) in reversed(stretches):
            text = f"{text[:start]}[{KINDS[-kind]}]{text[end:]}"
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            columns = list(batch.columns)
            columns[at] = pa.array([clean(t, s) for t, (_, s) in zip(texts, find_spans(model, texts))], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = StructType([StructField(f.name, StringType() if f.name == text_col else f.dataType) for f in docs.schema.fields])
    return docs.mapInArrow(run, schema)
