"""Nearest neighbours by inner product with an adaptive scan of dimensions.

Vectors lie in lists around centroids that are fitted on a bounded sample; every
vector is indexed. A query probes its nearest lists. Inside a list the vectors,
turned by a random rotation, are compared a block of columns at a time: after a
rotation the part still unseen is close to normal with a known spread, so a
candidate is dropped as soon as a test says it can't reach the query's current
k-th best. What is left is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import frames

#: Vectors that the centroids are fitted on, at most about so many.
SAMPLE_ROWS = 20_000
#: Vectors of a list that one task compares with up to ``QUERY_ROWS`` queries.
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000
#: Width of the test in standard deviations: 1 neighbour in 700 is lost to it.
DEVIATIONS = 3.0


def matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows of a vector column, as doubles, and which rows those are."""
    lengths = np.asarray(pc.list_value_length(vectors).fill_null(-1))
    rows = np.flatnonzero(lengths == width)
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    x = flat.reshape(-1, width)
    good = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
    return x[good], rows[good]


def fit_centroids(x: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of a spherical k-means."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    centroids = x[np.random.default_rng(5).choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centroids)
    return centroids


def probes_for(x: np.ndarray, centroids: np.ndarray, k: int, recall: float, queries: int = 500) -> int:
    """Lists to search so that ``recall`` of the true neighbours within the sample are found."""
    asking = x[:: max(1, len(x) // queries)]
    scores = asking @ x.T
    near = np.argsort(-scores, axis=1)[:, 1:k + 1]  # without the query itself
    own = (x @ centroids.T).argmax(axis=1)
    rank_of = np.argsort(np.argsort(-(asking @ centroids.T), axis=1), axis=1)
    if not near.size:
        return len(centroids)
    return 1 + int(np.quantile(np.take_along_axis(rank_of, own[near], axis=1), recall, method="higher"))


def _unseen(seen, full_q, full_x, rest_q, rest_x, columns: int):
    """Most that the unseen columns are likely to add to an inner product.

    After the rotation they point as much the same way as the seen ones do, give
    or take a few deviations, and never add more than their lengths allow.
    """
    length = np.sqrt(np.maximum((full_q**2 - rest_q**2) * (full_x**2 - rest_x**2), 1e-300))
    return rest_q * rest_x * np.minimum(1, np.maximum(seen / length, 0) + DEVIATIONS / np.sqrt(max(columns, 1)))


def scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
         bar: np.ndarray | None = None, tile: int = 2048) -> pd.DataFrame:
    """The k best candidates of each query in one list; none below ``bar`` is needed."""
    width = queries.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    q, x = queries @ rotation, vectors @ rotation
    edges = [0, *sorted({max(1, width // 4), max(1, width // 2), width})]
    rest_q, rest_x = ([np.sqrt(np.maximum((m[:, e:] ** 2).sum(axis=1), 0)) for e in edges[1:]] for m in (q, x))
    full_q, full_x = (np.linalg.norm(m, axis=1) for m in (q, x))
    best = pd.DataFrame({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.zeros(0), "row": np.zeros(0, np.int64)})
    least = np.full(len(q), -np.inf) if bar is None else bar.copy()
    start, size = 0, min(tile, 8 * k)  # a short first tile sets the bar
    while start < len(x):
        part = slice(start, start + size)
        seen = q[:, :edges[1]] @ x[part, :edges[1]].T
        unseen = _unseen(seen, full_q[:, None], full_x[part][None], rest_q[0][:, None], rest_x[0][part][None], width - edges[1])
        row, col = np.nonzero(seen + unseen >= least[:, None] - 1e-9)
        seen = seen[row, col]
        for step in range(1, len(edges) - 1):
            a, b = edges[step], edges[step + 1]
            seen = seen + np.einsum("ij,ij->i", q[row, a:b], x[start + col, a:b])
            unseen = _unseen(seen, full_q[row], full_x[start + col], rest_q[step][row], rest_x[step][start + col], width - b)
            keep = seen + unseen >= least[row] - 1e-9
            row, col, seen = row[keep], col[keep], seen[keep]
        other = query_ids[row] != ids[start + col]
        row, col = row[other], start + col[other]
        exact = (queries[row] * vectors[col]).sum(axis=1)
        best = pd.concat([best, pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[col], "score": exact, "row": row})], ignore_index=True)
        best = best.sort_values(["row", "score", "vec_id"], ascending=[True, False, True], kind="stable")
        best = best[best.groupby("row").cumcount() < k]
        full = best.groupby("row")["score"].agg(["size", "min"])
        full = full[full["size"] >= k]
        rows = full.index.to_numpy(np.int64)
        least[rows] = np.maximum(least[rows], full["min"].to_numpy())
        start, size = start + size, tile
    return best[["query_id", "vec_id", "score"]]


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score`` (inner
    product in double precision), ties to the smaller id. As many
    lists are searched as find ``recall`` of the neighbours within the sample, and
    more if they hold too few vectors. Vectors that are null, zero, of an unusual
    length, or hold a null or infinite number take no part; nor do null ids.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    frames.prepare(spark)
    source = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    out = "query_id long, vec_id long, score double"
    usual = source.groupBy(F.size("v").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    width, rows = usual
    every = max(1, rows // SAMPLE_ROWS)
    sample = source.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id", "v").limit(2 * SAMPLE_ROWS).toArrow().combine_chunks()
    sample_ids = sample.column("id").to_numpy()
    sample, used = matrix(sample.column("v").combine_chunks(), width)
    sample_ids = sample_ids[used]
    if not len(sample):
        sample, sample_ids = np.eye(1, width), np.array([-1])
    centroids = fit_centroids(sample, int(np.clip(np.sqrt(rows) / 4, 8, 1024)))
    probes = probes_for(sample, centroids, k, recall)

    known = spark.sparkContext.broadcast((sample, sample_ids, (sample @ centroids.T).argmax(axis=1)))

    def bars(x: np.ndarray, ids: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """A score that over k vectors of the probed lists reach for sure.

        It is the 2k-th best within the sample, so that a wrong drop or two still
        leaves k.
        """
        have, have_ids, own = known.value
        out = np.full(len(x), -np.inf)
        probed = np.zeros((len(x), len(centroids)), bool)
        np.put_along_axis(probed, lists, True, axis=1)
        if len(have) > 2 * k:
            for a in range(0, len(x), 256):
                score = x[a:a + 256] @ have.T
                score[(ids[a:a + 256, None] == have_ids[None]) | ~probed[a:a + 256, own]] = -np.inf
                out[a:a + 256] = np.partition(score, -2 * k, axis=1)[:, -2 * k]
        return out

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, at = matrix(batch.column("v"), width)
            near = x @ centroids.T
            lists = np.argsort(-near, axis=1, kind="stable")[:, :probes]
            asks = np.asarray(batch.column("asks").take(pa.array(at)))
            bar = np.full(len(x), -np.inf)
            bar[asks] = bars(x[asks], batch.column("id").to_numpy()[at][asks], lists[asks])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), pa.array(list(x), pa.list_(pa.float64())), pa.array(lists[:, 0].astype(np.int32)),
                 pa.array(asks), pa.array(bar)], names=["id", "v", "list", "asks", "bar"])

    placed = frames.cut_lineage(source.mapInArrow(assign, "id long, v array<double>, list int, asks boolean, bar double"))
    held = np.zeros(len(centroids), np.int64)
    for own, n in placed.groupBy("list").count().collect():
        held[own] = n

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest lists of each query: as many as usual, and more until they hold k others."""
        for batch in batches:
            x, _ = matrix(batch.column("v"), width)
            order = np.argsort(-(x @ centroids.T), axis=1, kind="stable")
            enough = 1 + (np.cumsum(held[order], axis=1) <= k).sum(axis=1)
            lists = [o[:max(probes, n)].astype(np.int32) for o, n in zip(order, enough)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), batch.column("bar"), pa.array(lists, pa.list_(pa.int32()))],
                                             names=["id", "v", "bar", "probes"])

    asking = frames.cut_lineage(placed.where("asks").select("id", "v", "bar").mapInArrow(choose, "id long, v array<double>, bar double, probes array<int>"))
    asking = asking.select("id", "v", "bar", F.explode("probes").alias("list"))
    # one row for each list, so small whatever the data
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    sizes = F.broadcast(frames.cut_lineage(sizes.join(asking.groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("query_blocks")), "list")))

    def spread(side, own, own_name, other, other_name, asks):
        return (side.join(sizes, "list").withColumn(own_name, F.pmod(F.xxhash64("id"), F.col(own)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("list", "x", "y", "id", "v", "bar", F.lit(asks).alias("asks")))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        ask, have = block[block.asks], block[~block.asks].sort_values("id")
        if ask.empty or have.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return scan(np.stack(ask.v), ask.id.to_numpy(), np.stack(have.v), have.id.to_numpy(), k, ask.bar.to_numpy())

    both = spread(placed, "blocks", "x", "query_blocks", "y", False).union(spread(asking, "query_blocks", "y", "blocks", "x", True))
    found = both.groupBy("list", "x", "y").applyInPandas(search, out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))
