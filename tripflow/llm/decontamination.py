"""Finding benchmark items in training documents, also edited or paraphrased.

Runs of ``SEED_WORDS`` words that documents share with a test item are seeds; a
shorter item is one seed as a whole. Around its seeds a passage is cut from the
document, and Smith-Waterman alignment of the words scores it against the items
that have one of its seeds. Passages of the same words are aligned once, however
many documents hold them.

Case and marks do not count. A seed that very many passages and items share, such
as the opening of all questions, would pair them all. Its pairs must share one of
the rarer words of the item as well: an item whose rarer words are all missing
from a passage cannot reach the threshold in it, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import frames
from tripflow.llm.shingles import document_words, gram_hashes, utf8_buffer

SEED_WORDS = 4
#: Words kept on either side of the seeds of a passage, at least; as many as the longest item has, if that is more.
MARGIN = 80
#: Pairs of a seed from which they must share a rarer word too.
CROWDED = 10_000
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(b".,;:!?\"'()*&%$#|")] = 32


def plain_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each row its number and the hashes of its words, in lower case and parted at marks."""
    raw, offsets = utf8_buffer(pc.utf8_lower(texts))
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_PLAIN[raw])])
    for i, words, _, _ in document_words(plain):
        yield i, words


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, words, seeds = [], [], []
        for i, own in plain_words(batch.column("item_text")):
            if len(own):
                rows.append(i)
                words.append(own.view(np.int64))
                seeds.append(np.unique(gram_hashes(own, SEED_WORDS)).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.list_(pa.int64())) for x in (words, seeds))],
                                         names=["item", "item_words", "seeds"])


def _passages(wanted: bytes, margin: int, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in frames.slices_by_bytes(batch, "text", 32 << 20):
                rows, firsts, passages, seeds, copies = [], [], [], [], []
                for i, words in plain_words(part.column("text")):
                    at, found = [], []
                    for n in lengths:
                        if len(words) >= n:
                            grams = gram_hashes(words, n).view(np.int64)
                            hits = np.flatnonzero(frames.has_bit(wanted, grams & (frames.FILTER_BITS - 1)))
                            at.append(hits)
                            found.append(grams[hits])
                    if not sum(map(len, at)):
                        continue
                    at, found = np.concatenate(at), np.concatenate(found)
                    order = np.argsort(at, kind="stable")
                    at, found = at[order], found[order]
                    cuts = np.flatnonzero(np.diff(at) > margin) + 1
                    for places, own in zip(np.split(at, cuts), np.split(found, cuts)):
                        a, b = max(0, places[0] - margin), min(len(words), places[-1] + SEED_WORDS + margin)
                        rows.append(i)
                        firsts.append(int(a))
                        passages.append(words[a:b].view(np.int64))
                        seeds.append(np.unique(own))
                        copies.append(xxhash.xxh3_128_digest(words[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(firsts, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (passages, seeds)), pa.array(copies, pa.binary())],
                    names=["id", "first_word", "passage", "seeds", "copy"])
    return run


def align(passage: Sequence, item: Sequence) -> tuple[float, int, int]:
    """Best local alignment of two runs of words: its score and its part of the passage.

    An equal word counts 1, another word or a gap -0.5.
    """
    if not len(passage) or not len(item):
        return 0.0, 0, 0
    p = np.asarray(passage)
    gap, place = 0.5, np.arange(len(p) + 1) * 0.5
    score, begin = np.zeros(len(p) + 1), np.arange(len(p) + 1)
    best = (0.0, 0, 0)
    for w in item:
        step = np.where(p == w, 1.0, -gap)
        here, start = np.zeros(len(p) + 1), np.arange(len(p) + 1)
        for value, origin in ((score[1:] - gap, begin[1:]), (score[:-1] + step, begin[:-1])):
            better = value > here[1:]
            here[1:][better], start[1:][better] = value[better], origin[better]
        # a gap in the item carries the best earlier score along the row
        lifted = here + place
        at = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), np.arange(len(lifted)), 0))
        score, begin = lifted[at] - place, start[at]
        k = int(score.argmax())
        if score[k] > best[0]:
            best = (float(score[k]), int(begin[k]), k)
    return best


def _aligned(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k, (passage, item) in enumerate(zip(batch.column("passage"), batch.column("item_words"))):
                held, words = passage.values.to_numpy(), item.values.to_numpy()
                # an alignment scores at most one for each word of the item that the passage has
                if np.isin(words, held).mean() < threshold:
                    continue
                score, start, end = align(held, words)
                if score / len(words) >= threshold:
                    found.append((k, score / len(words), start, end))
            rows, similarity, start, end = zip(*found) if found else ((),) * 4
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("copy").take(rows), batch.column("item").take(rows), pa.array(similarity, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                names=["copy", "item", "similarity", "start", "end"])
    return run


def rarer_words(items: DataFrame, threshold: float) -> DataFrame:
    """For each item the words, rarest first, of which a passage must have at least one.

    Without them, fewer than ``threshold`` of the item's words are left.
    """
    counts = items.select("item", F.explode("item_words").alias("word")).groupBy("item", "word").agg(F.count("*").alias("n"))
    common = counts.groupBy("word").agg(F.count("*").alias("items"))
    rarest_first = Window.partitionBy("item").orderBy("items", "word")
    return (counts.join(common, "word")
            .withColumn("total", F.sum("n").over(Window.partitionBy("item")))
            .withColumn("before", F.sum("n").over(rarest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n"))
            .where(F.col("total") - F.col("before") >= threshold * F.col("total")).select("item", "word"))


def candidate_pairs(texts: DataFrame, items: DataFrame, threshold: float, crowded: int) -> DataFrame:
    """Pairs (copy, item) that share a seed and may reach the threshold."""
    held = texts.select("copy", F.explode("seeds").alias("seed"))
    asked = items.select("item", F.explode("seeds").alias("seed"))
    busy = frames.cut_lineage(
        held.groupBy("seed").agg(F.count("*").alias("passages")).join(asked.groupBy("seed").agg(F.count("*").alias("items")), "seed")
        .select("seed", (F.col("passages").cast("double") * F.col("items") > crowded).alias("busy")))
    pairs = held.join(busy.where("NOT busy"), "seed").join(asked, "seed").select("copy", "item")
    if busy.where("busy").isEmpty():
        return pairs.distinct()

    # at a crowded seed, passage and item meet at each rarer word they share
    busy = busy.where("busy").select("seed")
    keys = frames.cut_lineage(asked.join(busy, "seed").join(rarer_words(items, threshold), "item").select("seed", "word", "item"))
    meeting = (texts.select("copy", F.array_distinct("passage").alias("words"), F.explode("seeds").alias("seed")).join(busy, "seed")
               .select("copy", "seed", F.explode("words").alias("word")))
    return pairs.union(meeting.join(keys, ["seed", "word"]).select("copy", "item")).distinct()


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the likeness.

    Returns the id columns of both sides, ``similarity`` (alignment score by
    words of the item, 1 for a whole copy), and ``first_word`` and ``n_words`` of
    the passage, counted in words parted at marks; one row for each document and
    item that reach ``threshold``. An item of fewer than ``SEED_WORDS`` words is
    found where a document has all of it. Null and empty texts and null ids match
    nothing; repeated ids count once. Other columns are not read. Seeds with over
    ``crowded`` pairs are joined in another way; that changes the work, not the result.
    """
    frames.prepare(docs.sparkSession)
    item_type, id_type = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    items = items.where(F.col(item_text_col).isNotNull() & F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text"))
    items = frames.cut_lineage(items.mapInArrow(_item_words, f"item {item_type}, item_words array<long>, seeds array<long>").distinct())
    wanted = frames.id_filter(items.select(F.explode("seeds").alias("seed")), "seed", hashed=True)
    size = items.select(F.size("item_words").alias("n"))
    longest = size.agg(F.max("n")).first()[0] or 0
    lengths = sorted(r[0] for r in size.select(F.least("n", F.lit(SEED_WORDS))).distinct().collect())

    source = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    passages = frames.cut_lineage(source.mapInArrow(_passages(wanted, max(MARGIN, longest), lengths), f"id {id_type}, first_word long, passage array<long>, seeds array<long>, copy binary"))
    texts = frames.cut_lineage(passages.select("copy", "passage", "seeds").dropDuplicates(["copy"]))
    pairs = candidate_pairs(texts, items, threshold, crowded)
    scored = (pairs.join(texts.select("copy", "passage"), "copy").join(items.select("item", "item_words"), "item").select("copy", "item", "passage", "item_words")
              .mapInArrow(_aligned(threshold), f"copy binary, item {item_type}, similarity double, start long, end long"))
    best = passages.select("id", "first_word", "copy").join(scored, "copy").groupBy("id", "item").agg(
        F.max(F.struct("similarity", (-(F.col("first_word") + F.col("start"))).alias("place"), (F.col("end") - F.col("start")).alias("n_words"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.place")).alias("first_word"), "best.n_words")
