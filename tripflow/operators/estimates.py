"""What to expect from past trips: the fare of a ride, and the demand of a zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.silver import small_enough_to_broadcast

DEFAULT_CUT_OFF = "2019-07-01 00:00:00"
DEFAULT_FIRST_DAY = dt.date(2019, 12, 1)
DEFAULT_DAYS = 31
#: Days that a zone's mean demand is taken over.
LEARNED_DAYS = 365
#: Trips that count as much as knowing nothing about a group.
CAUTION = 30
ZONE = ["pickup_borough", "pickup_zone"]


def _median(column: str) -> Column:
    """The median by a sketch of bounded size, so that a hot zone costs no memory."""
    return F.percentile_approx(column, 0.5, 10_000)


def fare_estimates(silver: DataFrame, cut_off: str = DEFAULT_CUT_OFF) -> DataFrame:
    """Expected total amount of every trip from ``cut_off`` on, learned from those before it.

    The median of all trips is corrected by the median error of the pickup zone,
    then of the dropoff zone, then of the year, each the less the fewer trips it
    has; later trips take the last year learned. A zone not seen before corrects
    nothing. Trips without an amount are left out; without earlier trips the
    estimate is 0.
    """
    end = F.lit(cut_off).cast("timestamp")
    paid = silver.where(F.col("total_amount").isNotNull()).select(
        "pickup_time", "pickup_zone_id", "dropoff_zone_id", "passenger_count", "total_amount",
        F.year(F.least(F.col("pickup_time"), end - F.expr("INTERVAL 1 SECOND"))).alias("year"))
    past = paid.where(F.col("pickup_time") < end)
    start = past.agg(_median("total_amount")).first()[0] or 0.0
    past, later = (df.withColumn("estimate", F.lit(start)) for df in (past, paid.where(F.col("pickup_time") >= end)))
    for group in ("pickup_zone_id", "dropoff_zone_id", "year"):
        errors = past.withColumn("error", F.col("total_amount") - F.col("estimate")).groupBy(group).agg(
            (_median("error") * F.count("*") / (F.count("*") + CAUTION)).alias("correction"))
        if small_enough_to_broadcast(errors):
            errors = F.broadcast(errors)
        past, later = (df.join(errors, group, "left").withColumn("estimate", F.col("estimate") + F.coalesce("correction", F.lit(0.0)))
                       .drop("correction") for df in (past, later))
    return later.select("pickup_time", "pickup_zone_id", "dropoff_zone_id", "passenger_count", "total_amount", "estimate")


def demand_forecast(gold: DataFrame, first_day: dt.date = DEFAULT_FIRST_DAY, days: int = DEFAULT_DAYS) -> DataFrame:
    """Passengers to expect per pickup zone and day, beside those that came.

    A zone's mean of the last 365 days, days without trips included, is weighted
    by how busy that day of the week was over all zones in the last 52 weeks. Zones
    are compared by their names, null being a value of its own; those without a trip
    before ``first_day`` have no row.
    """
    start = F.lit(first_day)
    daily = gold.groupBy(*ZONE, F.to_date("pickup_start_time").alias("pickup_date")).agg(
        F.coalesce(F.sum("total_passengers"), F.lit(0).cast("long")).alias("actual"))
    past = daily.where(F.col("pickup_date") < start)
    recent = F.when(F.col("pickup_date") >= F.date_sub(start, LEARNED_DAYS), F.col("actual")).otherwise(0)
    means = past.groupBy(*ZONE).agg((F.sum(recent) / LEARNED_DAYS).alias("mean"))

    weeks = past.where(F.col("pickup_date") >= F.date_sub(start, 364)).groupBy(F.dayofweek("pickup_date").alias("day")).agg(F.sum("actual").alias("n")).collect()
    total = sum(r.n for r in weeks)
    share = {d: 0.0 if total else 1.0 for d in range(1, 8)} | {r.day: 7 * r.n / total for r in weeks if total}
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.dayofweek("pickup_date"))

    expected = (means.withColumn("pickup_date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
                .select(*ZONE, "pickup_date", F.greatest(F.col("mean") * weight, F.lit(0.0)).alias("forecast"), F.lit(0).cast("long").alias("actual")))
    came = daily.where((F.col("pickup_date") >= start) & (F.col("pickup_date") < F.date_add(start, days))).select(
        *ZONE, "pickup_date", F.lit(None).cast("double").alias("forecast"), "actual")
    return (expected.unionByName(came).groupBy(*ZONE, "pickup_date").agg(F.max("forecast").alias("forecast"), F.sum("actual").alias("actual"))
            .where("forecast IS NOT NULL"))
