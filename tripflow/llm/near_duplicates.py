"""Near-duplicate documents by MinHash with tensored bands.

Documents are sets of word shingles; two are linked when their sets overlap by
a share of at least ``threshold``, and linked documents form groups.

* Equal sets fall together first, by an order-free digest.
* Each remaining set gets two small collections of half-keys (``TABLES`` each,
  of ``ROWS`` minhashes). A table key is a pair, one half-key from each
  collection: 144 tables from 72 minhashes instead of 864. Half-keys that only
  one set has are dropped before any pair is formed.
* In each table bucket, every set meets the bucket's hub, the set whose half-keys
  are the most common. Sketches of one byte for each minhash tell how alike the
  two are. Copies so give one pair each, not all pairs.
* The sets that are far from the hub are then compared with each other, by finer
  sketches, and paired only where they may be linked and their groups are not
  one already. Where many sets are left, as half-similar texts make it, the
  bucket is parted into blocks, and every two blocks meet in a task of their own.
* Pairs are confirmed on the full sets. Sets near a hub but not linked to it may
  still be linked to each other; they are compared with everything that met the
  same hub, in blocks.

Two sets at the threshold are missed with a chance of about 5 in 10,000,
at a share of 0.85 with less than 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import frames
from tripflow.llm.graphs import components
from tripflow.llm.shingles import document_words, mix, shingle_set

TABLES = 12
ROWS = 3
_SEEDS = np.random.default_rng(71).integers(0, 2**63, 2 * TABLES * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Rows of a side in one block comparison.
BLOCK = 1000
#: Sets that share less than this with a hub are not compared further through it.
NEAR_HUB = 0.4
#: Equal minhashes, of 72, from which a set and a hub are compared in full. At a
#: share of 0.8 fewer are equal with a chance of about 1 in 10,000.
CANDIDATE = 44
#: Equal minhashes from which a set leaves the bucket together with its hub. A set
#: linked to it is then a candidate of the same hub.
WITH_HUB = 58
#: Bins of the finer sketch, by which sets far from their hubs are compared.
BINS = 256
#: Standard deviations by which the overlap of two finer sketches may err. It errs by
#: more, to one side, with a chance of about 1 in 20,000.
DOUBT = 3.9
#: Sets of a bucket that one task compares by their sketches.
CROWDED = 4000


def half_keys(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The two collections of half-keys of a non-empty set, the first half first,
    and its sketch, the lowest byte of every minhash."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        part = shingles[a:a + 4096]
        np.minimum(low, (_SEEDS[:, None] * part[None]).min(axis=1), out=low)
    sketch = low.astype(np.uint8).tobytes()
    low = low.reshape(-1, ROWS)
    key = np.arange(len(low), dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * _SEEDS[k] + low[:, k])
    return key.view(np.int64), sketch


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in frames.slices_by_bytes(batch, "text", 32 << 20):
                size, digest, keys, sketches, fine = [], [], [], [], []
                for _, words, _, _ in document_words(part.column("text")):
                    s = shingle_set(words, n)
                    size.append(len(s))
                    digest.append(s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s)).tobytes() if len(s) else None)
                    own, sketch = half_keys(s) if len(s) else (None, None)
                    keys.append(own)
                    sketches.append(sketch)
                    fine.append(marks(s) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary()), pa.array(fine, pa.binary())],
                    names=["id", "n_shingles", "digest", "keys", "sketch", "marks"])
    return run


def _sets(n: int, wanted: bytes, known: bytes | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("position").to_numpy()
            keep = frames.has_bit(wanted, places)
            if known:
                keep &= ~frames.has_bit(known, places)
            for part in frames.slices_by_bytes(batch.filter(pa.array(keep)), "text", 32 << 20):
                sets = [shingle_set(words, n).tobytes() for _, words, _, _ in document_words(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])
    return run


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return 0
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    return int(np.count_nonzero(large[at] == small))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("hub_set", "other_set")]
        both = np.array([overlap(a, b) for a, b in zip(*sides)], np.int64)
        union = np.array([len(a) + len(b) for a, b in zip(*sides)], np.int64) - both
        yield pa.RecordBatch.from_arrays([batch.column("hub"), batch.column("other"), pa.array(both), pa.array(union)],
                                         names=["hub", "other", "both", "either"])


def _block_links(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Links from the loose sets of a block to its others, one for each set and group."""
        left, right = block[block.loose], block[~block.loose]
        if left.empty or right.empty:
            return pd.DataFrame({"u": [], "v": []}, dtype="int64")
        a, b = ([np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (left, right))
        words, at = np.unique(np.concatenate(a), return_inverse=True)
        size_a, size_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        both = np.zeros((len(a), len(b)), np.int64)
        row = np.repeat(np.arange(len(a)), size_a)
        for start in range(0, len(words), 4096):  # columns of the vocabulary, to bound memory
            own = words[start:start + 4096]
            here = (at >= start) & (at < start + len(own))
            x = np.zeros((len(a), len(own)), np.float32)
            x[row[here], at[here] - start] = 1
            y = np.zeros((len(b), len(own)), np.float32)
            for i, s in enumerate(b):
                j = np.searchsorted(own, s)
                j[j == len(own)] = 0
                y[i, j[own[j] == s]] = 1
            both += (x @ y.T).astype(np.int64)
        linked = 100 * both >= percent * (size_a[:, None] + size_b[None] - both)
        i, j = np.nonzero(linked)
        found = pd.DataFrame({"u": left["id"].to_numpy()[i], "v": right["id"].to_numpy()[j], "root": right["root"].to_numpy()[j]})
        return found[found.u != found.v].drop_duplicates(["u", "root"])[["u", "v"]]
    return run


def _sketches(column: pa.Array, width: int = len(_SEEDS)) -> np.ndarray:
    """One row of bytes for each sketch."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _equal_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to pairs of a set and its hub how many minhashes are equal."""
    for batch in batches:
        equal = (_sketches(batch.column("sketch")) == _sketches(batch.column("hub_sketch"))).sum(axis=1)
        kept = batch.drop_columns(["hub_sketch"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(equal, pa.int64())], names=[*kept.schema.names, "equal"])


def marks(shingles: np.ndarray) -> bytes:
    """A finer sketch: the shingles are dealt into ``BINS`` bins by a hash, and each bin
    keeps a byte of its smallest hash, or 0 if it is empty."""
    hashes = np.sort(mix(shingles * _SEEDS[0]))
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out = np.zeros(BINS, np.uint8)
    out[bins[first]] = hashes[first] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def bucket_pairs(sketches: np.ndarray, fine: np.ndarray, sizes: np.ndarray, groups: np.ndarray, share: float) -> list[tuple[int, int]]:
    """Pairs of rows of different groups that may overlap by ``share``.

    Where the finer sketches leave no doubt that a row is linked to another group, one
    pair stands for both groups, which then count as one.
    """
    n, pairs, groups = len(sketches), [], groups.copy()
    columns = np.ascontiguousarray(sketches.T)
    if n <= 256:  # most buckets hold no pair at all, which one comparison shows
        equal = (columns[:, :, None] == columns[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        if np.count_nonzero(equal >= CANDIDATE) == n:
            return pairs
    for row in range(n - 1):
        equal = (columns[:, row + 1:] == columns[:, row, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
        others = row + 1 + np.flatnonzero((equal >= CANDIDATE) & (groups[row + 1:] != groups[row]))
        if not len(others):
            continue
        filled = ((fine[others] | fine[row]) > 0).sum(axis=1)
        overlap = ((fine[others] == fine[row]) & (fine[row] > 0)).sum(axis=1) / filled
        # the fuller the bins against the union of two sets at the share, the less is left to chance
        union = (sizes[others] + sizes[row]) / (1 + share)
        doubt = DOUBT * np.sqrt(share * (1 - share) / filled * np.maximum(0, 1 - filled / union)) + 1 / filled
        for other in others[overlap >= share + doubt]:
            if groups[other] != groups[row]:
                pairs.append((row, int(other)))
                groups[groups == groups[other]] = groups[row]
        pairs += [(row, int(other)) for other in others[(overlap >= share - doubt) & (groups[others] != groups[row])]]
    return pairs


def _pairs_of_buckets(share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs, others = [], []
            for ids, sketches, fine, sizes, groups in zip(*[batch.column(c) for c in ("ids", "sketches", "marks", "sizes", "roots")]):
                ids, sizes, groups = (x.values.to_numpy() for x in (ids, sizes, groups))
                for a, b in bucket_pairs(_sketches(sketches.values), _sketches(fine.values, BINS), sizes, groups, share):
                    hubs.append(ids[a])
                    others.append(ids[b])
            yield pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(others, pa.int64())], names=["hub", "other"])
    return run


def _met_hubs(classes: DataFrame) -> DataFrame:
    """Every set beside the hub of each of its table buckets, with the number of equal minhashes."""
    # the place of a half-key says which collection it is from
    halves = classes.select("id", "sketch", F.posexplode("keys").alias("place", "key"))
    shared = halves.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    live = frames.cut_lineage(
        halves.join(shared, "key").groupBy("id", "sketch")
        .agg(F.sum("n").alias("common"),
             F.collect_list(F.when(F.col("place") < TABLES, F.col("key"))).alias("first"),
             F.collect_list(F.when(F.col("place") >= TABLES, F.col("key"))).alias("second"))
        .where("size(first) > 0 AND size(second) > 0"))
    member = (live.withColumn("a", F.explode("first")).withColumn("b", F.explode("second"))
              .select(F.xxhash64("a", "b").alias("bucket"), "id", "common", "sketch"))
    hub = (member.groupBy("bucket").agg(F.max(F.struct("common", (-F.col("id")).alias("id"), "sketch")).alias("hub"), F.count("*").alias("n"))
           .where("n > 1").select("bucket", (-F.col("hub.id")).alias("hub"), F.col("hub.sketch").alias("hub_sketch")))
    return frames.cut_lineage(
        member.join(hub, "bucket").where("id <> hub").select("bucket", "id", "sketch", "hub", "hub_sketch")
        .mapInArrow(_equal_minhashes, "bucket long, id long, sketch binary, hub long, equal long"))


def _pairs_far_from_hubs(met: DataFrame, classes: DataFrame, found: DataFrame, crowded: int, share: float) -> DataFrame:
    """Pairs (hub, other) of sets that share a bucket, may be linked and are far from its hub.

    ``found`` holds the groups known so far (``node``, ``root``), which need no more links inside.
    """
    rest = met.where(F.col("equal") < WITH_HUB).select("bucket", "id", "sketch")
    sizes = rest.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # a bucket in blocks 0, 1, 2, ... is compared in tasks (0, 1), (0, 2), (1, 2), ...
    blocks = F.when(F.col("n") > crowded, F.ceil(2 * F.col("n") / crowded)).otherwise(1)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    known = classes.select("id", "n_shingles", "marks").join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    rooted = rest.join(sizes, "bucket").join(known, "id")
    places = (rooted.withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .where("own <> with OR blocks = 1"))
    return (places.groupBy("bucket", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y"))
            .agg(F.sort_array(F.collect_list(F.struct("id", "sketch", "marks", "n_shingles", "root"))).alias("sets"))
            .select(F.col("sets.id").alias("ids"), F.col("sets.sketch").alias("sketches"), F.col("sets.marks").alias("marks"),
                    F.col("sets.n_shingles").alias("sizes"), F.col("sets.root").alias("roots"))
            .mapInArrow(_pairs_of_buckets(share), "hub long, other long").distinct())


def _ids_of(pairs: DataFrame) -> bytes:
    return frames.id_filter(pairs.select("hub").union(pairs.select("other")), "hub")


def _read_sets(source: DataFrame, n: int, wanted: bytes, known: bytes | None = None) -> DataFrame:
    """The full sets of the ids in ``wanted``, without those that ``known`` has given already."""
    return frames.cut_lineage(
        source.where("id IS NOT NULL").withColumn("position", frames.filter_position(F.col("id")))
        .mapInArrow(_sets(n, wanted, known), "id long, shingles binary").dropDuplicates(["id"]))


def _tried(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with the sizes of the intersection and union of their full sets."""
    return frames.cut_lineage(
        pairs.join(sets.toDF("hub", "hub_set"), "hub").join(sets.toDF("other", "other_set"), "other")
        .select("hub", "other", "hub_set", "other_set")
        .mapInArrow(_shares, "hub long, other long, both long, either long"))


def _linked(tried: DataFrame, percent: int) -> DataFrame:
    return tried.where(100 * F.col("both") >= percent * F.col("either")).select(F.col("hub").alias("u"), F.col("other").alias("v"))


def _to_roots(found: DataFrame) -> DataFrame:
    """Known groups as edges, from each node to its root."""
    return found.select(F.col("node").alias("u"), F.col("root").alias("v"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles overlap by ``threshold`` or more.

    Returns one row for each input row: the id column, ``n_shingles``,
    ``component_id`` (smallest id of its group) and ``kept`` (true for that
    document). A text with fewer than ``n`` words is one shingle; a null text or
    one without words is empty and linked with nothing. Ids are integers. Rows
    that repeat an id are all returned and their texts count as the id's; a row
    with a null id is returned with a null component and kept. Other columns are
    not read. Buckets with more than ``crowded`` sets beside their hub are
    compared in blocks; that changes the work, not the groups.
    """
    frames.prepare(docs.sparkSession)
    percent = round(100 * threshold)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = frames.cut_lineage(source.mapInArrow(_signatures(n), "id long, n_shingles long, digest binary, keys array<long>, sketch binary, marks binary"))

    equal = (rows.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    copies = rows.where("id IS NOT NULL").join(equal.where("copies > 1"), "digest").select(F.col("id").alias("u"), F.col("first").alias("v"))
    classes = rows.join(equal.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi").dropDuplicates(["id"])

    met = _met_hubs(classes)
    pairs = frames.cut_lineage(met.where(F.col("equal") >= CANDIDATE).select("hub", F.col("id").alias("other")).distinct())
    wanted = _ids_of(pairs)
    sets = _read_sets(source, n, wanted)
    tried = _tried(pairs, sets)
    found = frames.cut_lineage(components(_linked(tried, percent)))

    more = frames.cut_lineage(_pairs_far_from_hubs(met, classes, found, crowded, threshold).join(pairs, ["hub", "other"], "left_anti"))
    sets = sets.union(_read_sets(source, n, _ids_of(more), wanted))
    newly_tried = _tried(more, sets)
    tried = tried.union(newly_tried)
    found = frames.cut_lineage(components(_to_roots(found).union(_linked(newly_tried, percent))))

    edges = copies.union(_to_roots(found)).union(_links_beside_hubs(tried, found, sets, percent))
    roots = components(edges)
    return (rows.join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _links_beside_hubs(tried: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of sets that are near a hub without being linked to it.

    ``found`` holds the groups that all links known so far make.
    """
    near = tried.where(F.col("both") >= NEAR_HUB * F.col("either"))
    loose = near.where(100 * F.col("both") < percent * F.col("either")).select("hub", "other")
    # a set already in its hub's group needs no second look
    root = found.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    own = found.select(F.col("node").alias("other"), "root")
    loose = loose.join(root, "hub", "left").join(own, "other", "left").where("NOT (hub_root <=> root) OR root IS NULL").select("hub", "other")
    near = near.select("hub", "other").join(own, "other", "left").withColumn("root", F.coalesce("root", "other"))

    sizes = frames.cut_lineage(near.groupBy("hub").agg(F.count("*").alias("n_near")).join(loose.groupBy("hub").agg(F.count("*").alias("n_loose")), "hub")
                               .where("n_near > 1")
                               .select("hub", F.ceil(F.col("n_near") / BLOCK).alias("right_blocks"), F.ceil(F.col("n_loose") / BLOCK).alias("left_blocks")))

    def blocks(side: DataFrame, own_blocks: str, own_name: str, other_blocks: str, other_name: str) -> DataFrame:
        return (side.join(sizes, "hub").join(sets.withColumnRenamed("id", "other"), "other")
                .withColumn(own_name, F.pmod(F.xxhash64("other"), F.col(own_blocks)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))))

    cols = ["hub", "x", "y", F.col("other").alias("id"), "shingles", "root"]
    left = blocks(loose.withColumn("root", F.lit(None).cast("long")), "left_blocks", "x", "right_blocks", "y").select(*cols, F.lit(True).alias("loose"))
    right = blocks(near, "right_blocks", "y", "left_blocks", "x").select(*cols, F.lit(False).alias("loose"))
    return left.union(right).groupBy("hub", "x", "y").applyInPandas(_block_links(percent), "u long, v long")
