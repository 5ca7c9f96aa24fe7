"""The four streams of the chain and the change-feed stream.

* file ingest: dropped JSON files -> bronze/files
* message ingest: topic records -> decoded trips -> bronze/messages
* silver: both bronze feeds, read as streams -> typed, enriched trips
* gold: silver as a stream -> hourly totals in update mode -> each batch's
  touched groups upserted into gold, with its changes as version batch+1

Every stream checkpoints in its layer's generation, so a restart resumes
where the last committed batch ended. Stateless streams append to Parquet
file sinks, whose log makes each batch visible once, whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow import fs
from tripflow.functions.times import DEFAULT_HI, DEFAULT_LO
from tripflow.layout import Layout
from tripflow.operators.bronze import DEFAULT_COLOR, align_to_bronze
from tripflow.operators.gold import DEFAULT_WINDOW, hourly_zone_totals
from tripflow.operators.messages import decode_trip_values
from tripflow.operators.silver import to_silver
from tripflow.schemas import BRONZE, DROP, GOLD_CHANGES, RAW_TRIP, SILVER
from tripflow.session import settings
from tripflow.sinks.gold_table import DEFAULT_MAX_FILES as DEFAULT_MAX_GOLD_FILES
from tripflow.sinks.gold_table import GoldTable
from tripflow.sources.drops import DEFAULT_MAX_FILES, MAX_FILE_AGE, read_drop_stream
from tripflow.sources.tables import read_table_stream
from tripflow.sources.topic import DEFAULT_MAX_OFFSETS, DEFAULT_TOPIC, read_topic_stream
from tripflow.streaming.reads import observed

DEFAULT_INTERVAL = "1 second"

#: The running totals of every zone-hour are kept on disk, so they may outgrow
#: memory, and only their changes are checkpointed. A trip is late by the watermark
#: that also releases state, not by the one before it.
GOLD_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def files_per_batch(spark: SparkSession, max_files: int | None, per_core: int) -> int:
    """Files a stream over a stored layer takes per batch: ``per_core`` by default, 0 for no cap."""
    return per_core * spark.sparkContext.defaultParallelism if max_files is None else max_files


def silver_cap(spark: SparkSession, max_files: int | None = None) -> int:
    """Bronze files in a batch of the silver stream, all feeds together."""
    return files_per_batch(spark, max_files, 2)


def gold_cap(spark: SparkSession, max_files: int | None = None) -> int:
    """Silver files in a batch of the gold stream."""
    return files_per_batch(spark, max_files, 1)


def packed(frame: DataFrame) -> DataFrame:
    """A stream that stores each of its batches in one file a core at most.

    A batch of thousands of small files would else leave hundreds, and the stream
    that follows takes only so many files per batch.
    """
    return frame.coalesce(frame.sparkSession.sparkContext.defaultParallelism)


def kept(keep_drops: bool) -> tuple[str, ...]:
    """The columns that a layer has beside its own."""
    return tuple(DROP.fieldNames()) if keep_drops else ()


def stored(schema: StructType, keep_drops: bool) -> StructType:
    return StructType(schema.fields + DROP.fields) if keep_drops else schema


def _with_trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def file_ingest_frame(spark: SparkSession, drop_path: str, color: str = DEFAULT_COLOR,
                      max_files: int | None = DEFAULT_MAX_FILES, pattern: str = "*.json",
                      schema: StructType = RAW_TRIP, keep_drops: bool = False) -> DataFrame:
    trips = read_drop_stream(spark, drop_path, max_files=max_files, pattern=pattern, schema=schema)
    if keep_drops:
        trips = trips.select("*", F.col("_metadata.file_modification_time").alias("drop_time"), F.col("_metadata.file_name").alias("drop_name"))
    return align_to_bronze(observed(trips, "drops"), color, keep=kept(keep_drops))


def start_file_ingest(layout: Layout, drop_path: str, *, color: str = DEFAULT_COLOR,
                      max_files: int | None = DEFAULT_MAX_FILES, trigger: str | None = DEFAULT_INTERVAL,
                      available_now: bool = False, name: str = "ingest_files",
                      pattern: str = "*.json", schema: StructType = RAW_TRIP, feed: str = "files",
                      keep_drops: bool = False) -> StreamingQuery:
    """Stream dropped JSON files (``pattern`` under ``drop_path``) into a feed of bronze.

    Each feed needs its own stream ``name``, under which its progress is kept. With
    ``keep_drops`` each row keeps the name and time of its file, beside the bronze columns.
    """
    frame = file_ingest_frame(layout.spark, drop_path, color, max_files, pattern, schema, keep_drops)
    writer = (packed(frame).writeStream.queryName(layout.query_name(name)).format("parquet").outputMode("append")
              .option("checkpointLocation", layout.checkpoint("bronze", name)))
    return _with_trigger(writer, trigger, available_now).start(layout.bronze_feed(feed))


def message_ingest_frame(spark: SparkSession, *, topic: str = DEFAULT_TOPIC, color: str = DEFAULT_COLOR,
                         log_path: str | None = None, bootstrap_servers: str | None = None,
                         max_offsets: int | None = DEFAULT_MAX_OFFSETS, max_files: int | None = None,
                         options: dict | None = None) -> DataFrame:
    records = read_topic_stream(spark, topic, bootstrap_servers=bootstrap_servers, log_path=log_path,
                                max_offsets=max_offsets, max_files=max_files, options=options)
    if log_path:
        records = observed(records, "records")
    return align_to_bronze(decode_trip_values(records), color)


def start_message_ingest(layout: Layout, *, topic: str = DEFAULT_TOPIC, color: str = DEFAULT_COLOR,
                         log_path: str | None = None, bootstrap_servers: str | None = None,
                         max_offsets: int | None = DEFAULT_MAX_OFFSETS, max_files: int | None = None,
                         options: dict | None = None, trigger: str | None = DEFAULT_INTERVAL,
                         available_now: bool = False, name: str = "ingest_messages") -> StreamingQuery:
    """Stream Avro trip records of ``topic`` into the message feed of bronze."""
    frame = message_ingest_frame(layout.spark, topic=topic, color=color, log_path=log_path,
                                 bootstrap_servers=bootstrap_servers, max_offsets=max_offsets,
                                 max_files=max_files, options=options)
    writer = (packed(frame).writeStream.queryName(layout.query_name(name)).format("parquet").outputMode("append")
              .option("checkpointLocation", layout.checkpoint("bronze", name)))
    return _with_trigger(writer, trigger, available_now).start(layout.bronze_feed("messages"))


def bronze_stream(layout: Layout, max_files: int | None = None, keep_drops: bool = False) -> DataFrame:
    """Bronze read as a stream from its first file: the union of its feed sinks.

    The feeds share the cap of ``max_files`` a batch; each may read one at least.
    """
    cap = silver_cap(layout.spark, max_files)
    each = cap and max(1, cap // len(layout.feeds))
    parts = [observed(read_table_stream(layout.spark, layout.bronze_feed(f), stored(BRONZE, keep_drops), each), f) for f in layout.feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_frame(layout: Layout, *, max_files: int | None = None, lo: str = DEFAULT_LO,
                 hi: str = DEFAULT_HI, keep_drops: bool = False) -> DataFrame:
    return to_silver(bronze_stream(layout, max_files, keep_drops), layout.read_zones(), lo, hi, keep=kept(keep_drops))


def start_silver(layout: Layout, *, max_files: int | None = None, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI,
                 trigger: str | None = DEFAULT_INTERVAL, available_now: bool = False,
                 name: str = "etl_silver", keep_drops: bool = False) -> StreamingQuery:
    """Stream bronze into silver: typed, enriched with both zones, in range."""
    frame = silver_frame(layout, max_files=max_files, lo=lo, hi=hi, keep_drops=keep_drops)
    writer = (packed(frame).writeStream.queryName(layout.query_name(name)).format("parquet").outputMode("append")
              .option("checkpointLocation", layout.checkpoint("silver", name)))
    return _with_trigger(writer, trigger, available_now).start(layout.table("silver"))


def silver_stream(layout: Layout, max_files: int | None = None, keep_drops: bool = False) -> DataFrame:
    schema, cap = stored(SILVER, keep_drops), gold_cap(layout.spark, max_files)
    return observed(read_table_stream(layout.spark, layout.table("silver"), schema, cap), "silver")


def gold_frame(layout: Layout, *, max_files: int | None = None, window: str = DEFAULT_WINDOW,
               watermark: str | None = None) -> DataFrame:
    silver = silver_stream(layout, max_files)
    if watermark:
        silver = silver.withWatermark("pickup_time", watermark)
    return hourly_zone_totals(silver, window)


class GoldUpsert:
    """foreachBatch handler: upsert a batch's touched groups as version batch+1.

    ``fail_after_changes`` makes the handler raise once, right after storing
    the changes of that version and before updating gold, to exercise recovery.
    """

    def __init__(self, gold_path: str, changes_path: str, fail_after_changes: int | None = None,
                 max_files: int = DEFAULT_MAX_GOLD_FILES):
        self.gold_path = gold_path
        self.changes_path = changes_path
        self.max_files = max_files
        self.fail_after_changes = fail_after_changes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = GoldTable(batch.sparkSession, self.gold_path, self.changes_path, self.max_files)
        version = int(batch_id) + 1
        if fs.exists(batch.sparkSession, table.version_path(version)):
            # A replayed batch: its changes are stored. The batch still runs so
            # that the aggregation state of this batch is committed, then its
            # months are rebuilt from the stored changes.
            batch.write.format("noop").mode("overwrite").save()
            table.commit(batch, version, check=False)
            return
        if self.fail_after_changes == version:
            self.fail_after_changes = None
            table.record_changes(batch, version, check=False)
            raise RuntimeError(f"stopped after storing the changes of version {version}")
        table.commit(batch, version, check=False)


def start_gold(layout: Layout, *, max_files: int | None = None, window: str = DEFAULT_WINDOW,
               watermark: str | None = None, trigger: str | None = DEFAULT_INTERVAL,
               available_now: bool = False, name: str = "etl_gold",
               fail_after_changes: int | None = None, max_gold_files: int = DEFAULT_MAX_GOLD_FILES) -> StreamingQuery:
    """Stream silver into gold: running hourly totals, upserted per batch.

    Gold is compacted along the way, so that it never takes more than ``max_gold_files`` files.
    """
    table = layout.gold()
    frame = gold_frame(layout, max_files=max_files, window=window, watermark=watermark)
    handler = GoldUpsert(table.path, table.changes_path, fail_after_changes, max_gold_files)
    writer = (frame.writeStream.queryName(layout.query_name(name)).outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", layout.checkpoint("gold", name)))
    with settings(layout.spark, GOLD_STATE):
        return _with_trigger(writer, trigger, available_now).start()


def change_stream(spark: SparkSession, changes_path: str, start_version: int = 0,
                  max_files: int | None = None) -> DataFrame:
    """Gold's change feed as a stream from ``start_version``, following new versions.

    A version's folder is renamed into place whole, so each version is seen
    once and entire.
    """
    reader = spark.readStream.schema(GOLD_CHANGES).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(changes_path).where(F.col("_commit_version") >= F.lit(int(start_version)))


def start_change_stream(spark: SparkSession, changes_path: str, sink_path: str, checkpoint: str, *,
                        start_version: int = 0, trigger: str | None = DEFAULT_INTERVAL,
                        available_now: bool = False, name: str = "gold_changes") -> StreamingQuery:
    frame = change_stream(spark, changes_path, start_version)
    writer = (frame.writeStream.queryName(name).format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger, available_now).start(sink_path)
