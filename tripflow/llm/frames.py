"""Small DataFrame helpers shared by the corpus operations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import ship_package, shared_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make the package importable in tasks and name a checkpoint folder."""
    ship_package(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that it is computed once
    and outlives any executor."""
    prepare(df.sparkSession)
    return df.checkpoint()


def slices_by_bytes(batch: pa.RecordBatch, column: str, limit: int) -> list[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in ``column`` each."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
    return [batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]


#: Bits in an id filter: 4 MB, whatever the size of the data.
FILTER_BITS = 1 << 25
_PAGE_BITS = 1 << 15


def _bit(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame, column: str, hashed: bool = False) -> bytes:
    """A 4 MB bitmap that holds every value of ``column`` and few others.

    It only saves work before an exact join: a full bitmap lets all rows pass.
    A column that is a hash already gives its lowest bits.
    """
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS)) if hashed else _bit(F.col(column))
    pages = (ids.groupBy(F.floor(bit / _PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(_PAGE_BITS))).alias("bits")).collect())
    out = bytearray(FILTER_BITS // 8)
    for page, bits in pages:
        start = page * (_PAGE_BITS // 8)
        out[start:start + len(bits)] = bits
    return bytes(out)


def filter_position(column: Column) -> Column:
    """Where ``has_bit`` looks for a value of the column."""
    return _bit(column)


def has_bit(bitmap: bytes, positions: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(bitmap, np.uint8)
    return (bits[positions >> 3] >> (positions & 7).astype(np.uint8)) & 1 == 1


def groups_for(rows: int, rows_per_group: int) -> int:
    return max(1, math.ceil(rows / rows_per_group))
