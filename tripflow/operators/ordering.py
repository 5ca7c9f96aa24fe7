"""Global order positions and running maxima without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
These helpers range-partition the rows instead, work inside each range, and
combine per-range results through a table with one row per range (at most the
shuffle partition count), so the work stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_range_part"


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols])
    return ranged.withColumn(_PART, F.spark_partition_id())


def ordered_positions(df: DataFrame, order_cols: list[str], name: str = "position",
                      partitions: int | None = None, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` by ``order_cols`` (nulls first): start, start+1, ...

    Rows with equal order values get distinct, consecutive positions in an
    arbitrary order among themselves; pass distinct rows for stable numbers.
    """
    ranged = _ranged(df, order_cols, partitions).persist()
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(_PART).orderBy(*order)))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select(_PART, "_offset")
    out = local.join(F.broadcast(offsets), _PART)
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long")) \
        .drop(_PART, "_local", "_offset")


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value_col`` over rows strictly before each row.

    Rows are ordered by ``order_col``, whose values must be distinct. The first
    row gets null.
    """
    ranged = _ranged(df, [order_col], partitions).persist()
    w_local = Window.partitionBy(_PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(value_col).over(w_local))
    per_part = ranged.groupBy(_PART).agg(F.max(value_col).alias("_part_max"))
    carried = per_part.withColumn(
        "_carry", F.max("_part_max").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    ).select(_PART, "_carry")
    out = local.join(F.broadcast(carried), _PART)
    best: Column = F.greatest(F.col("_carry"), F.col("_local_max"))
    return out.withColumn(name, best).drop(_PART, "_local_max", "_carry")


def running_sums(df: DataFrame, order_col: str, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Replace each of ``value_cols`` by its sum over all rows up to and including the row.

    Rows are ordered by ``order_col``, whose values must be distinct. Nulls count as 0.
    """
    ranged = _ranged(df, [order_col], partitions).persist()
    w_local = Window.partitionBy(_PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    w_parts = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    per_part = ranged.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in value_cols])
    carried = per_part.select(_PART, *[F.sum(c).over(w_parts).alias(f"_carry_{c}") for c in value_cols])
    local = ranged.withColumns({c: F.sum(c).over(w_local) for c in value_cols})
    total = {c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_carry_{c}"), F.lit(0)) for c in value_cols}
    return local.join(F.broadcast(carried), _PART).withColumns(total).select(*df.columns)
