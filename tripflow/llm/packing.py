"""Packing documents into as few fixed-length training sequences as possible.

Documents become token ids with an end mark; only those longer than a sequence
are cut. Partitions of pieces are packed by best-fit decreasing, and a lower
bound from dual-feasible functions says how many sequences each one needs at
least. Where a partition used more, the pieces of its unfilled sequences are
exchanged with those of other such partitions and packed again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import frames
from tripflow.llm.tokens import tokenizer_path

#: Pieces packed by one task; 100 bytes each.
GROUP_ROWS = 200_000

#: Runs of white space that the splitter of the encoder doesn't get.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")

PIECES = "id {id}, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """Encoder with the ids of a byte-level vocabulary file of the ``tokenizers`` library.

    The merges are those of the file; running them with tiktoken is about seven
    times as fast.
    """
    import json

    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # byte-level vocabularies write printable bytes as themselves and shift the others past 255
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in word): rank for word, rank in spec["model"]["vocab"].items() if word not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def encode(encoder, text: str | None) -> np.ndarray:
    """Ids of a text; special strings inside it count as their tokens.

    The splitter matches white space one character at a time and gives up on very
    long runs. Such a run is one word but for its last character, which belongs to
    what follows, if that is not a special string; so it is encoded by itself.
    """
    text, done, ids = text or "", 0, []
    for run in _LONG_BLANK.finditer(text):
        alone = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
        end = run.end() if alone else run.end() - 1
        ids += [encoder.encode_to_numpy(text[done:run.start()], allowed_special="all", disallowed_special=()),
                np.array(encoder._encode_single_piece(text[run.start():end]))]
        done = end
    ids.append(encoder.encode_to_numpy(text[done:], allowed_special="all", disallowed_special=()))
    return np.concatenate(ids).astype("<u4")


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first may be short."""
    first = (len(ids) - 1) % capacity + 1
    return [(0, first), *((s, capacity) for s in range(first, len(ids), capacity))]


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of these lengths needs, by dual-feasible functions.

    Total length gives the plain bound. Raising long pieces to a full sequence
    and dropping those of up to ``e`` tokens, and rounding to multiples of
    ``capacity / k``, are functions that keep every feasible sequence feasible.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    total = int(count @ size)
    best = -(-total // capacity)
    many, weight = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    long = many[-1] - many[capacity - e]
    middle = weight[capacity - e] - weight[e - 1]
    best = max(best, int((long + -(-middle // capacity)).max(initial=0)))
    for k in range(1, 21):
        scaled = (k + 1) * size
        rounded = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(count @ rounded) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the fill of each sequence."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set if a sequence has exactly g free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = gaps >> n
        if fitting:
            gap = n + (fitting & -fitting).bit_length() - 1
            b = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, b = capacity, len(fill)
            fill.append(0)
        where[i], offset[i] = b, fill[b]
        fill[b] += n
        if gap > n:
            open_by_gap[gap - n].append(b)
            gaps |= 1 << (gap - n)
    return where, offset, np.array(fill, np.int64)


def pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int, id_col: str, text_col: str, tokenizer_dir: str | None) -> DataFrame:
    """The pieces of every document with length and checksum, without their ids."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path(vocabulary, tokenizer_dir))
        for batch in batches:
            rows, parts = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(encoder, text.as_py()), np.uint32(end_id)).astype("<u4")
                for k, (start, length) in enumerate(cut(ids, capacity)):
                    rows.append(i)
                    parts.append((k, start, length, zlib.crc32(ids[start:start + length].tobytes())))
            piece, start, length, crc = zip(*parts) if parts else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES.format(id=id_type))


def _pack(capacity: int, turn: int, last: bool):
    def run(frames_in: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        got = [f for f in frames_in if len(f)]
        if not got:
            return
        own = pd.concat(got, ignore_index=True)
        lengths = own["length"].to_numpy(np.int64)
        where, own["offset"], fill = best_fit_decreasing(lengths, capacity)
        least = lower_bound(lengths, capacity)
        certified = len(fill) == least
        own["sequence_id"] = where + ((turn << 56) + (TaskContext.get().partitionId() << 32))
        own["settled"] = last or certified or fill[where] == capacity
        yield own
    return run


def pack(docs: DataFrame, capacity: int = 2048, vocabulary: str = "byte_bpe_50k.json", end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns for each piece of a document: the id column, ``piece`` (from 0),
    ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in that
    sequence. A null or empty text is a document of the end mark alone; repeated
    rows are documents of their own. Other columns are not read.
    """
    frames.prepare(docs.sparkSession)
    todo = frames.cut_lineage(pieces(docs, capacity, vocabulary, end_id, id_col, text_col, tokenizer_dir))
    schema = todo.schema.simpleString()[7:-1] + ",offset:bigint,sequence_id:bigint,settled:boolean"
    rows, done, turn = todo.count(), None, 0
    while True:
        groups = frames.groups_for(rows, group_rows)
        tried = frames.cut_lineage(todo.repartition(groups).mapInPandas(_pack(capacity, turn, groups == 1), schema))
        loose = tried.where("NOT settled")
        left = loose.count()
        # an exchange that settles next to nothing has no better partners to offer
        if left > 0.98 * rows:
            tried, left = tried.withColumn("settled", F.lit(True)), 0
        settled = tried.where("settled")
        done = settled if done is None else done.union(settled)
        if not left:
            break
        todo, rows, turn = loose.drop("offset", "sequence_id", "settled"), left, turn + 1
    return done.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
