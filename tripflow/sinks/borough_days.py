"""Daily totals per borough, kept up to date from gold's change feed.

The table takes in only versions that it has not yet applied. It keeps the
newest image of every zone-hour, so an update replaces that hour's earlier
totals, and sums them into days. Each run writes a new generation and then moves
the pointer, which also names the last version applied: a run that dies halfway
leaves the table as it was, and a version applied again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import fs
from tripflow.operators.upsert import latest_images
from tripflow.schemas import GOLD, GOLD_MEASURES, INSERT
from tripflow.sinks.gold_table import GoldTable

DAY_COLUMNS = ["color", "pickup_borough", "pickup_date", "zone_hours", *GOLD_MEASURES]


def borough_days(gold: DataFrame) -> DataFrame:
    """Gold rows summed per color, borough and UTC day; nulls are skipped."""
    return gold.groupBy("color", "pickup_borough", F.to_date("pickup_start_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("zone_hours"), *[F.sum(m).alias(m) for m in GOLD_MEASURES])


class BoroughDays:
    """A daily table in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _state(self) -> tuple[int, str | None]:
        """The last version applied and the live generation."""
        state = fs.get_pointer(self.spark, self.path, "APPLIED")
        if state is None:
            return -1, None
        version, generation = state.split(" ")
        return int(version), f"{self.path}/{generation}"

    def catch_up(self, gold: GoldTable, until: int | None = None) -> list[int]:
        """Apply the versions not yet applied, up to ``until`` if given; return them."""
        applied, live = self._state()
        versions = [v for v in gold.versions() if v > applied and (until is None or v <= until)]
        if not versions:
            return []
        images = gold.read_changes(versions[0]).where(F.col("_commit_version") <= versions[-1])
        if live:
            stored = self.spark.read.schema(GOLD).parquet(f"{live}/zone_hours")
            images = images.unionByName(
                stored.withColumns({"_change_type": F.lit(INSERT), "_commit_version": F.lit(applied).cast("long")}),
                allowMissingColumns=True)
        generation = f"applied-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{generation}"
        latest_images(images).write.parquet(f"{folder}/zone_hours")
        borough_days(self.spark.read.schema(GOLD).parquet(f"{folder}/zone_hours")).write.parquet(f"{folder}/days")
        fs.set_pointer(self.spark, self.path, "APPLIED", f"{versions[-1]} {generation}")
        return versions

    def read(self) -> DataFrame:
        _, live = self._state()
        if live is None:
            return borough_days(self.spark.createDataFrame([], GOLD))
        return self.spark.read.parquet(f"{live}/days").select(*DAY_COLUMNS)
