"""Conversations out of messages that quote each other.

Lines that begin with one or more ``>`` are quotes, as many levels deep. What a
message says itself and what it quotes on each level are normalised and hashed.
A message answers the one whose own words and quotes are all its levels of
quotes; failing that, the one that agrees with most of them, from the first on.
A message that quotes only some paragraphs answers the first message that says the
rarest of them.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import frames

_MARKS = re.compile(r"[ \t>]*>")
_BLANK_LINES = re.compile(r"\n\s*\n")


def quote_levels(text: str | None) -> list[str]:
    """The text on each quote level, the message's own words first.

    Every level up to the deepest is there, empty if no line is on it. Quotes
    with other lines between them are paragraphs of their own.
    """
    levels: list[list[str]] = [[]]
    before = 0
    for line in (text or "").splitlines():
        marks = _MARKS.match(line)
        depth = marks[0].count(">") if marks else 0
        while len(levels) <= depth:
            levels.append([])
        if depth and depth != before and levels[depth]:
            levels[depth].append("")
        before = depth
        levels[depth].append(line[marks.end():].removeprefix(" ") if marks else line)
    return ["\n".join(lines).strip() for lines in levels]


def passage_hash(text: str) -> int | None:
    """Equal for passages that differ in case, white space or line breaks only."""
    plain = " ".join(text.lower().split())
    return xxhash.xxh3_64_intdigest(plain.encode("utf-8", "replace")) - (1 << 63) if plain else None


def paragraph_hashes(level: str, whole: int | None) -> list[int]:
    """The hash of each paragraph of a level whose own hash is ``whole``."""
    paragraphs = _BLANK_LINES.split(level)
    hashes = [whole] if len(paragraphs) == 1 else map(passage_hash, paragraphs)
    return list({h for h in hashes if h is not None})


def level_chain(hashes: list[int | None]) -> list[int]:
    """From the hash of each level, one of the first, of the first two and so on, and at last of all with their end.

    Empty if the first level is.
    """
    hashes = hashes[:]
    while hashes and hashes[-1] is None:
        hashes.pop()
    if not hashes or hashes[0] is None:
        return []
    chain = [0]
    for h in hashes:
        chain.append(xxhash.xxh3_64_intdigest(struct.pack("<qq", chain[-1], h or 0)) - (1 << 63))
    chain.append(xxhash.xxh3_64_intdigest(struct.pack("<q", chain[-1])) - (1 << 63))
    return chain[1:]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, own, quoted, says, repeats = [], [], [], [], []
        known: dict[bytes, int | None] = {}  # the messages of a thread quote the same passages
        for text in batch.column("text"):
            levels = quote_levels(text.as_py())
            texts.append(levels[0])
            hashes = []
            for level in levels:
                key = xxhash.xxh3_128_digest(level.encode("utf-8", "replace"))
                if key not in known:
                    known[key] = passage_hash(level)
                hashes.append(known[key])
            own.append(level_chain(hashes))
            quoted.append(level_chain(hashes[1:]))
            says.append(paragraph_hashes(levels[0], hashes[0]))
            repeats.append(paragraph_hashes(levels[1], hashes[1]) if len(levels) > 1 else [])
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), pa.array(texts, pa.string()), *(pa.array(x, pa.list_(pa.int64())) for x in (own, quoted, says, repeats))],
                                         names=["message_id", "text", "own", "quoted", "says", "repeats"])


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Link every message to the one it answers.

    Ids are integers that grow with time; a message answers earlier ones only,
    and of several equal originals the first. Returns ``conversation_id`` (id of
    its first message), ``message_id``, ``parent_id`` (null for a first message or
    one whose original is not there), ``depth`` (answers before it) and ``text``
    without quotes. Ordered by depth and id, a conversation reads in the order of
    its replies. A null text is empty; rows with a null id are left out, and of
    rows that repeat an id one stays. Other columns are not read.
    """
    frames.prepare(messages.sparkSession)
    source = messages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("message_id"), F.col(text_col).alias("text"))
    said = frames.cut_lineage(source.mapInArrow(_parsed, "message_id long, text string, own array<long>, quoted array<long>, says array<long>, repeats array<long>").dropDuplicates(["message_id"]))

    # one row for each message with its quotes, however often it was sent
    whole = F.lit(-1)
    originals = said.where(F.size("own") > 0).groupBy(F.try_element_at("own", whole).alias("all")).agg(F.min("message_id").alias("original"))
    quoting = said.where(F.size("quoted") > 0).select("message_id", "quoted", "repeats", F.try_element_at("quoted", whole).alias("all"))
    answers = quoting.join(originals, "all", "left").select("message_id", F.when(F.col("original") < F.col("message_id"), F.col("original")).alias("parent_id"), "quoted", "repeats")
    answers = frames.cut_lineage(answers.select("message_id", "parent_id", *(F.when(F.col("parent_id").isNull(), F.col(c)).alias(c) for c in ("quoted", "repeats"))))

    # the others look for the most levels that an earlier message shares
    others = answers.where("parent_id IS NULL").select("message_id", "quoted")
    alike = said.withColumn("first", F.get("own", F.lit(0))).join(others.select(F.get("quoted", F.lit(0)).alias("first")).distinct(), "first", "left_semi")
    parts = alike.select("message_id", F.explode("own").alias("part")).groupBy("part").agg(F.min("message_id").alias("original"))
    partly = (others.select("message_id", F.posexplode("quoted").alias("levels", "part")).join(parts, "part").where("original < message_id")
              .groupBy("message_id").agg(F.max_by("original", "levels").alias("parent_id")))
    linked = frames.cut_lineage(answers.where("parent_id IS NOT NULL").select("message_id", "parent_id").union(partly))

    # what is left may quote some paragraphs only
    repeated = (answers.where("parent_id IS NULL").join(linked, "message_id", "left_anti")
                .select("message_id", F.explode("repeats").alias("paragraph")))
    sources = (said.select("message_id", F.explode("says").alias("paragraph")).join(repeated.select("paragraph").distinct(), "paragraph", "left_semi")
               .groupBy("paragraph").agg(F.min("message_id").alias("original"), F.count("*").alias("messages")))
    in_part = (repeated.join(sources, "paragraph").where("original < message_id")
               .groupBy("message_id").agg(F.min(F.struct("messages", "original")).alias("rarest")).select("message_id", "rarest.original"))
    parents = frames.cut_lineage(linked.union(in_part))

    # each round doubles how far a message sees; those that see a first message rest
    climbing = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).cast("long").alias("depth"))
    rested = climbing.limit(0)
    while True:
        above = rested.union(climbing).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        seen = frames.cut_lineage(climbing.join(above, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")))
        rested = rested.union(seen.where("NOT moved").drop("moved"))
        climbing = seen.where("moved").drop("moved")
        if climbing.isEmpty():
            break
    paths = rested
    return (said.select("message_id", "text").join(parents, "message_id", "left").join(paths, "message_id", "left")
            .select(F.coalesce("top", "message_id").alias("conversation_id"), "message_id", "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "text"))
