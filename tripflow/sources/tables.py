"""Stored layers read in batch or as a stream of their appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.drops import MAX_FILE_AGE


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_table_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files: int | None = None) -> DataFrame:
    """Stream a stored layer from its first file and follow later appends.

    A layer written by a streaming file sink is listed through the sink's own
    log, so only committed files are read, each once.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)
