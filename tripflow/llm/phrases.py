"""Word phrases that occur together more often than their parts suggest.

Phrases are counted with weighted acyclic automata. An automaton of level n holds
the runs of n words of one language: states named by the first n - 1 words, sorted,
and from each state arcs that read the last word and carry a count. A task builds
the automata of its own texts from sorted runs, cut into ranges of first words and
last words. The automata of one range are then united and their counts summed, so
a very frequent first word is still spread over many ranges.

Levels are built one after the other: a run can only be frequent if the shorter
runs in it are. A bitmap of fixed size lets most others go before they are
shipped. The counts of a phrase's parts are found by following the arcs again: the
phrases are joined to the arcs of both parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import frames
from tripflow.llm.shingles import CHUNK_BYTES, mix, utf8_buffer, word_hashes, word_spans

#: Characters that end a piece; no phrase crosses them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS.encode())] = True
_NEXT = np.uint64(0xA0761D6478BD642F)

#: Bytes of text for each range of automata, on average.
RANGE_BYTES = 64 << 20
#: Arcs that a task holds before it hands its automata on.
HELD_ARCS = 2_000_000
#: Frequent phrases up to which a lookup broadcasts them, at about 60 bytes each.
BROADCAST_ARCS = 1_000_000
#: Parts in which the phrases of a language are ranked before its leaders meet.
RANKED_PARTS = 200

_AUTOMATON = "lang string, first int, last int, states binary, fanout binary, labels binary, weights binary, spelling array<string>"
_ARCS = "lang string, words array<long>, n long, run long, spelling string"


def run_hashes(columns) -> np.ndarray:
    """One hash for each run of words; ``columns`` holds the first words, the second ones and so on."""
    out = np.zeros(1, np.uint64)
    for words in columns:
        out = mix(out * _NEXT + words)
    return out


class Arcs:
    """Counted runs of words of one length and language, one row of ``words`` each.

    ``spelling`` gives the word itself where the runs are single words.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, spelling: pa.Array | None = None):
        self.words, self.weights, self.spelling = words, weights, spelling

    @staticmethod
    def union(parts: list[Arcs]) -> Arcs:
        """All runs of the parts in order, equal ones once with their counts added."""
        words = np.concatenate([p.words for p in parts])
        order = np.lexsort(words.T[::-1])
        words = words[order]
        at = _starts(words)
        weights = np.add.reduceat(np.concatenate([p.weights for p in parts])[order], at) if len(at) else np.zeros(0, np.int64)
        spelling = None
        if parts[0].spelling is not None:
            spelling = pa.concat_arrays([p.spelling for p in parts]).take(pa.array(order[at]))
        return Arcs(words[at], weights, spelling)

    def pack(self, lang: str, ranges: int) -> pa.RecordBatch:
        """One automaton for each range of states and labels, every state stored once."""
        first = run_hashes(self.words[:, :-1].T) % np.uint64(ranges)
        place = (first * np.uint64(ranges) + mix(self.words[:, -1]) % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place = place[order]
        rows = []
        for own in np.split(order, np.flatnonzero(np.diff(place)) + 1) if len(order) else []:
            states = self.words[own, :-1]
            at = _starts(states)
            spelling = self.spelling.take(pa.array(own)).to_pylist() if self.spelling is not None else None
            rows.append((states[at].tobytes(), np.diff(at, append=len(own)).astype(np.uint32).tobytes(),
                         self.words[own, -1].tobytes(), self.weights[own].tobytes(), spelling))
        places = np.unique(place)
        states, fanout, labels, weights, spelling = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows), pa.string()), pa.array(places // ranges, pa.int32()), pa.array(places % ranges, pa.int32()),
             *(pa.array(x, pa.binary()) for x in (states, fanout, labels, weights)), pa.array(spelling, pa.list_(pa.string()))],
            names=["lang", "first", "last", "states", "fanout", "labels", "weights", "spelling"])

    @staticmethod
    def unpack(batch: pa.RecordBatch, length: int) -> Iterator[Arcs]:
        """The runs of ``length`` words of each automaton of a batch."""
        for row in range(batch.num_rows):
            states, fanout, labels, weights = (
                np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                for name, kind in (("states", np.uint64), ("fanout", np.uint32), ("labels", np.uint64), ("weights", np.int64)))
            before = np.repeat(states.reshape(len(fanout), length - 1), fanout, axis=0)
            spelling = batch.column("spelling")[row].values
            yield Arcs(np.column_stack([before, labels]), weights, spelling)


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return np.flatnonzero(new)


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All words in order, some megabytes at a time: bytes, starts, ends and piece number."""
    raw, offsets = utf8_buffer(texts)
    raw = np.insert(raw, offsets[1:], 10)  # the words of two texts are never in one piece
    a = pieces = 0
    while a < len(raw):
        b = min(a + CHUNK_BYTES, len(raw))
        while b < len(raw) and not (_ENDS[raw[b]] or raw[b] in (9, 32)):
            b += 1
        ends = _ENDS[raw[a:b]]
        part = np.where(ends, np.uint8(32), raw[a:b])
        starts, stops = word_spans(part)
        ended = pieces + np.cumsum(ends)
        yield part, starts, stops, ended[starts]
        a, pieces = b, int(ended[-1])


def _spelling(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    low = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw).tobytes()
    return pa.array([low[a:b].decode() for a, b in zip(starts.tolist(), stops.tolist())], pa.string())


def count_runs(texts: pa.Array, length: int, frequent: bytes | None = None) -> Iterator[Arcs]:
    """Runs of ``length`` words within pieces, counted chunk by chunk.

    ``frequent`` is a bitmap of the runs one word shorter that are worth extending.
    """
    words, piece = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for raw, starts, stops, pieces in _chunks(texts):
        # runs that began in the chunk before go on here
        kept = len(words) - min(len(words), length - 1)
        words = np.concatenate([words[kept:], word_hashes(raw, starts, stops)])
        piece = np.concatenate([piece[kept:], pieces])
        n = len(words) - length + 1
        if n < 1:
            continue
        inside = piece[:n] == piece[length - 1:]
        if frequent is not None:
            short = run_hashes([words[k:n + 1 + k] for k in range(length - 1)])
            known = frames.has_bit(frequent, (short & np.uint64(frames.FILTER_BITS - 1)).astype(np.int64))
            inside &= known[:-1] & known[1:]
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        if length == 1:
            _, where, weights = np.unique(words[at], return_index=True, return_counts=True)
            yield Arcs(words[at[where], None], weights, _spelling(raw, starts[at[where]], stops[at[where]]))
            continue
        _, where, weights = np.unique(run_hashes([words[at + k] for k in range(length)]), return_index=True, return_counts=True)
        yield Arcs(np.column_stack([words[at[where] + k] for k in range(length)]), weights)


def _build(length: int, ranges: int, frequent=None):
    """Automata of the texts of a task, in one row for each language and range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[Arcs]] = {}
        size = 0
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for part in frames.slices_by_bytes(batch.filter(pc.equal(batch.column("lang"), lang)), "text", 32 << 20):
                    for arcs in count_runs(part.column("text"), length, frequent and frequent.value):
                        held.setdefault(lang, []).append(arcs)
                        size += len(arcs.weights)
                        if size > HELD_ARCS:
                            yield from (Arcs.union(parts).pack(x, ranges) for x, parts in held.items())
                            held, size = {}, 0
        yield from (Arcs.union(parts).pack(x, ranges) for x, parts in held.items())
    return run


def _unite(length: int, least: int):
    """The automata of one range as one; returns the runs with ``least`` or more occurrences."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, settled = [], 0, 0
        for batch in batches:
            for arcs in Arcs.unpack(batch, length):
                held.append(arcs)
                size += len(arcs.weights)
                if size > 2 * settled + HELD_ARCS:
                    held = [Arcs.union(held)]
                    size = settled = len(held[0].weights)
        arcs = Arcs.union(held)
        often = np.flatnonzero(arcs.weights >= least)
        words = arcs.words[often]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(often) + 1) * length, pa.int32()), pa.array(words.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * len(often), pa.string()), lists, pa.array(arcs.weights[often]), pa.array(run_hashes(words.T).view(np.int64)),
             arcs.spelling.take(pa.array(often)) if arcs.spelling is not None else pa.nulls(len(often), pa.string())],
            names=["lang", "words", "n", "run", "spelling"])
    return run


def frequent_runs(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All single words, and the runs of 1 to ``longest`` words with ``least`` or more occurrences.

    ``texts`` has ``lang`` and ``text``; both results have ``lang``, ``words`` (as
    hashes), ``n`` and ``spelling`` (of single words).
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(4, int((size / RANGE_BYTES) ** 0.5) + 1)
    words = found = level = frequent = None
    for length in range(1, longest + 1):
        automata = texts.mapInArrow(_build(length, ranges, frequent), _AUTOMATON)
        level = frames.cut_lineage(automata.groupBy("lang", "first", "last").applyInArrow(_unite(length, 1 if length == 1 else least), _ARCS))
        if length == 1:
            words, level = level, level.where(F.col("n") >= least)
        found = found.union(level) if found else level
        if length < longest:
            frequent = texts.sparkSession.sparkContext.broadcast(frames.id_filter(level, "run", hashed=True))
    return words, found.drop("run")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 inside_share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words stick together most.

    A phrase has 2 to ``longest`` words and ``least`` or more occurrences ``a``. Cut
    in two, its parts occur ``l`` and ``r`` times; ``score`` is a million times
    a * a / (l * r), rounded down, at the cut where that is lowest. A phrase goes if
    a longer one around it has ``inside_share`` percent of its occurrences or more.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. Null texts are empty and a null language is ``und``.
    Repeated rows count each time. Other columns are not read.
    """
    frames.prepare(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words, runs = frequent_runs(texts, longest, least)
    arcs = runs.select("lang", "words", "n")
    if arcs.count() <= BROADCAST_ARCS:
        arcs = F.broadcast(arcs)

    phrases = runs.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).withColumns(
        {"before": F.slice("words", F.lit(1), F.col("k")), "after": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = (cuts.join(arcs.toDF("lang", "before", "l"), ["lang", "before"]).join(arcs.toDF("lang", "after", "r"), ["lang", "after"])
            .withColumn("score", F.expr("(1000000BD * cast(a AS decimal(18, 0)) * cast(a AS decimal(18, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")))
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    lengths = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    around = (phrases.where(F.size("words") > 2).select("lang", "words", "a", lengths)
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
              .groupBy("lang", F.slice("words", F.col("at"), F.col("length")).alias("words")).agg(F.max("a").alias("longer")))
    free = (scored.join(around, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_share * F.col("a")))
            .select("lang", "words", "a", "cut.*"))

    # ties at the end of the list stay until their words are spelled out; a language is ranked in parts first
    order = [F.desc("score"), F.desc("a")]
    leading = free.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        leading = leading.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= top)
    spelled = (leading.select("*", F.posexplode("words").alias("at", "word"))
               .join(words.select("lang", F.col("words")[0].alias("word"), "spelling"), ["lang", "word"])
               .groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "spelling"))).alias("parts"))
               .withColumn("phrase", F.array_join("parts.spelling", " ")))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
