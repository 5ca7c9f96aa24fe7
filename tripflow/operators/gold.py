"""Silver -> gold: hourly totals per color, pickup borough and pickup zone.

The aggregate is a plain ``groupBy`` with a one-hour tumbling window, so Spark
plans a partial aggregate before the shuffle: each task ships one row per
group it saw, and a hot zone costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import hour_bucket
from tripflow.schemas import GOLD_COLUMNS

DEFAULT_WINDOW = "1 hour"
DEFAULT_THRESHOLD = 100

GROUP_COLUMNS = ["color", "pickup_borough", "pickup_zone"]


def hourly_zone_totals(silver: DataFrame, window: str = DEFAULT_WINDOW,
                       extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows: sums of passengers, distance, minutes and amount per zone-hour.

    Nulls are skipped and a group whose values are all null gets null. Null
    borough or zone names form their own groups; names compare exactly.
    ``extra_keys`` adds grouping columns (such as a batch number) in front.
    """
    grouped = silver.groupBy(*extra_keys, *GROUP_COLUMNS,
                             hour_bucket("pickup_time", window).alias("window"))
    totals = grouped.agg(
        F.sum("passenger_count").cast("long").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("trip_minutes").alias("total_minutes"),
        F.sum("total_amount").alias("total_amount"),
    )
    return totals.select(
        *extra_keys,
        "color",
        F.col("window.start").alias("pickup_start_time"),
        F.col("window.end").alias("pickup_end_time"),
        "pickup_borough",
        "pickup_zone",
        "total_passengers",
        "total_distance",
        "total_minutes",
        "total_amount",
    )


def busy_zone_report(gold: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Zone-hours with more than ``threshold`` passengers, by borough, zone, hour."""
    return (
        gold.where(F.col("total_passengers") > F.lit(threshold))
        .select(*GOLD_COLUMNS)
        .orderBy(F.col("pickup_borough").asc_nulls_first(), F.col("pickup_zone").asc_nulls_first(),
                 F.col("pickup_start_time").asc_nulls_first())
    )


def route_totals(silver: DataFrame) -> DataFrame:
    """Trips, amounts, tips and mean minutes per pair of pickup and dropoff zone name.

    A to B and B to A are two routes. Null names form their own groups; null
    values are skipped.
    """
    return silver.groupBy("color", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("total_tips"),
        F.avg("trip_minutes").alias("average_minutes"),
    )
