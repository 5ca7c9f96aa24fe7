"""The zone lookup: a header CSV of strings, typed once for enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import ZONES, ZONES_RAW


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone CSV as read with its header: every column a string."""
    return spark.read.schema(ZONES_RAW).option("header", True).csv(path)


def register_zone_csv(spark: SparkSession, raw: DataFrame, name: str = "zones_csv") -> str:
    """Expose the all-string zone rows to SQL under ``name``."""
    raw.select(*[F.col(f.name).cast("string") for f in ZONES_RAW.fields]).createOrReplaceTempView(name)
    return name


def type_zones(raw: DataFrame) -> DataFrame:
    """Typed zones: LocationID as int after trimming, other columns unchanged.

    A LocationID that is not a whole number in int range becomes null and the
    row is kept. Repeated rows and repeated ids are kept too.
    """
    return raw.select(
        F.trim(F.col("LocationID")).try_cast("int").alias("LocationID"),
        F.col("Borough").cast("string"),
        F.col("Zone").cast("string"),
        F.col("service_zone").cast("string"),
    )


def load_zones(spark: SparkSession, raw: DataFrame, table_path: str,
               view_name: str = "zones_csv") -> DataFrame:
    """Insert the zone CSV into the typed zone table, replacing a previous load.

    The CSV rows are first exposed to SQL as an all-string table, then selected
    with explicit casts into the typed table, which is returned as read back.
    """
    register_zone_csv(spark, raw, view_name)
    typed = spark.sql(
        f"SELECT try_cast(trim(LocationID) AS INT) AS LocationID, Borough, Zone, service_zone "
        f"FROM {view_name}"
    )
    typed.coalesce(1).write.mode("overwrite").parquet(table_path)
    return read_zones(spark, table_path)


def read_zones(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(ZONES).parquet(table_path)
