"""Trip topic records.

With a Kafka connector on the classpath and brokers given, the topic is read
with Spark's ``kafka`` source. Without one, a topic is a folder of Parquet
files holding the same records (key, value, topic, partition, offset,
timestamp, timestampType), as ``tripflow.sinks.topic.publish_records``
writes them; it is read as a file stream, each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import TOPIC_RECORD
from tripflow.sources.drops import MAX_FILE_AGE

DEFAULT_TOPIC = "yellow_taxi"
DEFAULT_MAX_OFFSETS = 960000
#: Most records that publishing puts into one file of a Parquet topic folder.
DEFAULT_RECORDS_PER_FILE = 100_000


def files_within(spark: SparkSession, log_path: str, max_offsets: int) -> int:
    """How many topic files hold at most ``max_offsets`` records together.

    Files to come may be as full as the fullest one now, or as publishing makes
    them. A file that alone holds more than the cap is an error.
    """
    stored = spark.read.schema(TOPIC_RECORD).parquet(log_path)
    fullest = stored.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0] or 0
    if fullest > max_offsets:
        raise ValueError(f"a file under {log_path} holds {fullest} records, over the {max_offsets} allowed in a batch")
    return max_offsets // max(fullest, min(DEFAULT_RECORDS_PER_FILE, max_offsets))


def read_topic_stream(spark: SparkSession, topic: str = DEFAULT_TOPIC, *,
                      bootstrap_servers: str | None = None, log_path: str | None = None,
                      starting_offsets: str = "earliest",
                      max_offsets: int | None = DEFAULT_MAX_OFFSETS,
                      max_files: int | None = None,
                      fail_on_data_loss: bool = False,
                      options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offset.

    ``bootstrap_servers`` selects the Kafka source, where ``max_offsets`` caps
    the records of a batch and lost offsets are tolerated unless
    ``fail_on_data_loss``; ``options`` pass through (authentication, timeouts).
    ``log_path`` selects a Parquet topic folder instead; a batch then takes as
    many files as stay within ``max_offsets`` records, and at most ``max_files``.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_offsets:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if not log_path:
        raise ValueError("give bootstrap_servers or log_path")
    reader = (spark.readStream.schema(TOPIC_RECORD).option("latestFirst", False)
              .option("maxFileAge", MAX_FILE_AGE)
              .option("ignoreMissingFiles", str(not fail_on_data_loss).lower()))
    caps = [int(max_files)] if max_files else []
    if max_offsets:
        caps.append(files_within(spark, log_path, int(max_offsets)))
    if caps:
        reader = reader.option("maxFilesPerTrigger", min(caps))
    return reader.parquet(log_path).where(F.col("topic") == F.lit(topic))
