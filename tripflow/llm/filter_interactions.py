"""What each text filter removes, alone and after the others.

Filters of a cleaning chain overlap: what one removes depends on those before it.
The audit marks every document with the filters it fails, counts the documents of
each combination once, and works out every order of the filters from these counts.

Whether a text repeats an earlier one takes all texts. A counting Bloom filter
goes first: each task counts its own texts in a sparse sketch, the sketches are
added up page by page, and a text with any counter at 1 is unique for sure. Only
the rest are shuffled, to find the smallest id of each exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import frames
from tripflow.llm.shingles import mix

#: Probes of a text in the sketch, and counters for each text.
PROBES = 3
COUNTERS_PER_TEXT = 16
#: Most counters of a sketch. As a bitmap they take 32 MB; with more texts than fit, more of them are compared exactly.
MOST_COUNTERS = 1 << 28
_PAGE = 1 << 16
#: Texts that a task counts before it hands on its sketch.
_FLUSH = 1 << 20

REPEATED = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too short, B too repetitive, C too many capitals, D with special signs."""
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    size = F.size(words)
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": size < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * size,
            "C": 100 * capitals > 2 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def _probes(digest: np.ndarray, counters: int) -> np.ndarray:
    steps = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None]
    return (mix(digest.view(np.uint64)[None] + steps * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(counters - 1)).astype(np.int64)


def _sketch(counters: int):
    def pages(digests: list[np.ndarray]) -> pa.RecordBatch:
        spots, n = np.unique(_probes(np.concatenate(digests), counters), return_counts=True)
        edges = np.flatnonzero(np.diff(spots // _PAGE, prepend=-1))
        low, more = (spots % _PAGE).astype(np.uint16), n > 1
        parts = [(slice(a, b)) for a, b in zip(edges, [*edges[1:], len(spots)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(spots[edges] // _PAGE, pa.int64()), pa.array([low[p].tobytes() for p in parts], pa.binary()),
             pa.array([low[p][more[p]].tobytes() for p in parts], pa.binary())], names=["page", "seen", "again"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column("digest").to_numpy())
            size += batch.num_rows
            if size >= _FLUSH:
                yield pages(held)
                held, size = [], 0
        if size:
            yield pages(held)
    return run


def _add_up(key: tuple, sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One page of counters, which stop at 2, as a bitmap of those that reached it."""
    count = np.zeros(_PAGE, np.uint8)
    for batch in sketches:
        for seen, again in zip(batch.column("seen"), batch.column("again")):
            for spots in (seen, again):
                count[np.frombuffer(spots.as_buffer(), np.uint16)] += 1
            np.minimum(count, 2, out=count)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(count == 2, bitorder="little").tobytes()])], names=["page", "bits"])


def repeat_filter(digests: DataFrame) -> tuple[bytes, int]:
    """A bitmap of the counters that two or more texts share, and their number.

    ``digests`` has one long ``digest`` for each text. The size grows with the
    number of texts up to 32 MB.
    """
    wanted = max(1, digests.count()) * COUNTERS_PER_TEXT
    counters = min(MOST_COUNTERS, max(_PAGE, 1 << (wanted - 1).bit_length()))
    pages = (digests.select("digest").mapInArrow(_sketch(counters), "page long, seen binary, again binary")
             .groupBy("page").applyInArrow(_add_up, "page long, bits binary").collect())
    out = bytearray(counters // 8)
    for page, bits in pages:
        out[page * _PAGE // 8:(page + 1) * _PAGE // 8] = bits
    return bytes(out), counters


def _may_repeat(bitmap: bytes, counters: int, digest: pa.Array) -> np.ndarray:
    return frames.has_bit(bitmap, _probes(digest.to_numpy(), counters)).all(axis=0)


def first_ids(docs: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``marked`` with the flag ``unsure``, and the smallest id of each exact text among the unsure.

    ``docs`` has ``id``, ``text`` and ``digest``; ``marked`` has ``digest``.
    """
    spark = docs.sparkSession
    bitmap, counters = repeat_filter(marked)
    shared = spark.sparkContext.broadcast(bitmap)

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("unsure", pa.array(_may_repeat(shared.value, counters, b.column("digest"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(_may_repeat(shared.value, counters, b.column("digest"))))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema)
    unsure = docs.where("id IS NOT NULL").mapInArrow(pick, docs.schema)
    first = unsure.groupBy("text", "digest").agg(F.min("id").alias("id")).select("id", "digest", F.lit(True).alias("first"))
    return marked.mapInArrow(flag, f"{columns}, unsure boolean"), first


def _orders(letters: str):
    """For every order and step: what was applied before, and the filter applied, as bits."""
    orders = ["".join(p) for p in permutations(letters)]
    bit = {x: 1 << i for i, x in enumerate(letters)}
    before = np.array([sum(bit[x] for x in o[:s]) for o in orders for s in range(len(o))])
    own = np.array([bit[x] for o in orders for x in o])
    return orders, before, own


def _audit(letters: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, before, own = _orders(letters)
        masks = np.arange(1 << len(letters))
        fails = (masks[None] & own[:, None]) != 0
        reached = (masks[None] & before[:, None]) == 0
        hit = fails & reached
        cases = {"kept": reached & ~fails, "removed": hit, "redundant": fails & ~reached, "unique_fails": masks[None] == own[:, None]}
        for batch in batches:
            for row in batch.to_pylist():
                n = np.zeros((3, len(masks)), np.int64)
                for c in row["combinations"]:
                    n[:, c["mask"]] = c["n"], c["good"], c["toxic"]
                out = {name: case.astype(np.int64) @ n[0] for name, case in cases.items()}
                out |= {"good_lost": hit.astype(np.int64) @ n[1], "toxic_lost": hit.astype(np.int64) @ n[2]}
                share = {o: int(out["removed"][own == o].sum()) for o in np.unique(own)}
                steps = len(letters)
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(own), "filter_order": np.repeat(orders, steps).tolist(),
                    "step": pa.array(np.tile(np.arange(1, steps + 1), len(orders)), pa.int32()), **out,
                    "shapley": pa.array([share[o] for o in own], pa.int64())})
    return run


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                        filters=text_filters) -> DataFrame:
    """Documents kept and removed at every step of every order of the filters, per part.

    ``filters`` gives the conditions of a text by one-letter names; ``E``, being
    identical to the text of a smaller id, is added. ``labels`` may hold
    ``quality`` and ``toxic`` of a document. ``shapley`` sums what a filter removes
    over all orders. Null texts are empty and null parts are the empty string. A
    row without an id never counts as a repeat, nor do rows that repeat an id and
    its text; an id with several labels counts as 1 if any is. Without documents
    there are no rows. Other columns are not read.
    """
    frames.prepare(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    source = source.withColumn("digest", F.xxhash64("text"))
    conditions = filters(F.col("text"))
    letters = "".join(conditions) + REPEATED
    mask = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions.values())), F.lit(0))
    marked = frames.cut_lineage(source.select("id", "part", "digest", mask.alias("mask")))
    flagged, first = first_ids(source.select("id", "text", "digest"), marked)

    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    repeats = F.col("unsure") & F.col("id").isNotNull() & F.col("first").isNull()
    combinations = (flagged.join(first, ["id", "digest"], "left").join(known, "id", "left")
                    .withColumn("mask", F.col("mask") + F.when(repeats, F.lit(1 << (len(letters) - 1))).otherwise(F.lit(0)))
                    .groupBy("part", "mask").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                                                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
                    .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("combinations")))
    counts = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return combinations.mapInArrow(_audit(letters), f"part string, filter_order string, step int, {counts}")
