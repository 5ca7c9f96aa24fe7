"""Ingest that sets unreadable records aside instead of failing on them or keeping empty rows.

Each feed runs as two streams over the same input: one writes the readable records
to bronze, the other the unreadable ones to the quarantine, with where they came
from. Both sinks write every record once, also over a restart, so together they
always hold what was read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.avro import kinds_of, undecodable
from tripflow.layout import Layout
from tripflow.operators.bronze import DEFAULT_COLOR, align_to_bronze
from tripflow.operators.messages import decode_trip_values
from tripflow.schemas import RAW_TRIP, TOPIC_RECORD
from tripflow.session import ship_package
from tripflow.sources.drops import DEFAULT_MAX_FILES, MAX_FILE_AGE
from tripflow.sources.topic import DEFAULT_TOPIC, read_topic_stream
from tripflow.streaming.jobs import packed

QUARANTINE = T.StructType([
    T.StructField("feed", T.StringType(), True), T.StructField("file_name", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True), T.StructField("offset", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True)])
_BROKEN = "_unreadable"


def parse_lines(lines: DataFrame) -> DataFrame:
    """JSON lines (``value``) as trips, with the text of a line that is no trip in ``_unreadable``."""
    schema = T.StructType([*RAW_TRIP.fields, T.StructField(_BROKEN, T.StringType(), True)])
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": _BROKEN})
    return lines.where(F.trim("value") != "").select("*", parsed.alias("trip")).select("file_name", "trip.*")


def mark_undecodable(records: DataFrame) -> DataFrame:
    """Topic records with the flag ``_unreadable`` on values that are no Avro trip; null is one."""
    ship_package(records.sparkSession)
    kinds = kinds_of(RAW_TRIP)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(_BROKEN, pa.array(undecodable(batch.column("value"), kinds)))

    return records.select(*TOPIC_RECORD.fieldNames()).mapInArrow(mark, T.StructType([*TOPIC_RECORD.fields, T.StructField(_BROKEN, T.BooleanType(), True)]))


def quarantine_path(layout: Layout, feed: str) -> str:
    return f"{layout.layer_dir('bronze')}/quarantine/{feed}"


def read_quarantine(layout: Layout) -> DataFrame:
    """The records set aside from all feeds."""
    return layout.spark.read.schema(QUARANTINE).parquet(*[quarantine_path(layout, f) for f in ("files", "messages")])


def _start(layout: Layout, frame: DataFrame, path: str, name: str) -> StreamingQuery:
    return (packed(frame).writeStream.queryName(layout.query_name(name)).format("parquet").trigger(availableNow=True)
            .option("checkpointLocation", layout.checkpoint("bronze", name)).start(path))


def _lines(spark: SparkSession, drop_path: str, pattern: str, max_files: int) -> DataFrame:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", max_files)
    return parse_lines(reader.text(f"{drop_path.rstrip('/')}/{pattern}").select("value", F.col("_metadata.file_path").alias("file_name")))


def start_file_ingest(layout: Layout, drop_path: str, *, color: str = DEFAULT_COLOR, pattern: str = "*.json",
                      max_files: int = DEFAULT_MAX_FILES) -> list[StreamingQuery]:
    """Dropped files into bronze, lines that are no trip into the quarantine, until all are read."""
    trips, broken = (_lines(layout.spark, drop_path, pattern, max_files) for _ in range(2))
    aside = broken.where(F.col(_BROKEN).isNotNull()).select(
        F.lit("files").alias("feed"), "file_name", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.encode(_BROKEN, "UTF-8").alias("content"))
    return [_start(layout, align_to_bronze(trips.where(F.col(_BROKEN).isNull()), color), layout.bronze_feed("files"), "ingest_files"),
            _start(layout, aside, quarantine_path(layout, "files"), "quarantine_files")]


def start_message_ingest(layout: Layout, topic_log: str, *, topic: str = DEFAULT_TOPIC, color: str = DEFAULT_COLOR) -> list[StreamingQuery]:
    """Topic records into bronze, values that are no trip into the quarantine, until all are read."""
    good, broken = (mark_undecodable(read_topic_stream(layout.spark, topic, log_path=topic_log)) for _ in range(2))
    aside = broken.where(F.col(_BROKEN)).select(
        F.lit("messages").alias("feed"), F.lit(None).cast("string").alias("file_name"), "partition", "offset", F.col("value").alias("content"))
    return [_start(layout, align_to_bronze(decode_trip_values(good.where(~F.col(_BROKEN))), color), layout.bronze_feed("messages"), "ingest_messages"),
            _start(layout, aside, quarantine_path(layout, "messages"), "quarantine_messages")]
