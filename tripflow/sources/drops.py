"""Dropped JSON trip files, read as a stream of files.

Each file is read exactly once, those present at the start included, oldest
modification time first. A malformed line becomes a row of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.schemas import RAW_TRIP

DEFAULT_MAX_FILES = 9600
#: Spark skips files that are older than this against the newest one it has seen.
#: Drops arrive out of order, so the limit is a hundred years.
MAX_FILE_AGE = "36500d"


def read_drop_stream(spark: SparkSession, path: str, *, max_files: int | None = DEFAULT_MAX_FILES,
                     pattern: str = "*.json", schema: StructType = RAW_TRIP) -> DataFrame:
    """Stream the JSON trip files under ``path`` with the fixed schema of their feed."""
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.json(f"{path.rstrip('/')}/{pattern}")
