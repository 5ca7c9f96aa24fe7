import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import bronze_df, zones_df
from tripflow.operators.estimates import demand_forecast, fare_estimates
from tripflow.operators.gold import busy_zone_report
from tripflow.operators.silver import to_silver
from tripflow.schemas import GOLD

FIRST = dt.date(2019, 12, 1)


def test_later_amounts_change_no_estimate(spark):
    silver = to_silver(bronze_df(spark), zones_df(spark))
    later = F.col("pickup_time") >= "2020-01-01"
    doubled = silver.withColumn("total_amount", F.when(later, F.col("total_amount") * 2).otherwise(F.col("total_amount")))
    first, second = (fare_estimates(df, "2020-01-01 00:00:00").orderBy("pickup_time").collect() for df in (silver, doubled))
    assert len(first) == 2 and [r.estimate for r in first] == [r.estimate for r in second]
    assert fare_estimates(silver, "2010-01-01 00:00:00").where("estimate = 0").count() == silver.count()


def test_forecast_learns_from_the_past_alone(spark):
    hour = "yellow", dt.datetime(2019, 11, 20, 5), dt.datetime(2019, 11, 20, 6)
    past = [(*hour, "N", "A", 730, 1.0, 1.0, 1.0), (*hour, None, None, None, 1.0, 1.0, 1.0)]
    new = [("yellow", dt.datetime(2019, 12, 4, 1), dt.datetime(2019, 12, 4, 2), b, z, 9, 1.0, 1.0, 1.0) for b, z in (("N", "A"), ("S", "B"))]
    schema = GOLD
    a, b = (demand_forecast(spark.createDataFrame(rows, schema), days=7).orderBy("pickup_zone", "pickup_date").collect() for rows in (past, past + new))
    assert [r.forecast for r in a] == [r.forecast for r in b] and len(a) == 14
    # all trips came on a Wednesday
    assert {(r.pickup_date.weekday(), r.forecast) for r in b if r.forecast} == {(2, 14.0)}
    assert [r.actual for r in b if r.actual] == [9]


def test_busy_zones_come_by_borough_zone_and_hour(spark):
    rows = [("yellow", dt.datetime(2019, 1, 1, h), dt.datetime(2019, 1, 1, h + 1), b, z, n, 1.0, 1.0, 1.0)
            for b, z, h, n in [("b", "x", 2, 200), ("b", "x", 1, 101), ("a", "z", 3, 150), (None, "y", 4, 300), ("b", None, 5, 400), ("a", "a", 1, 100)]]
    got = busy_zone_report(spark.createDataFrame(rows, GOLD)).collect()
    assert [(r.pickup_borough, r.pickup_zone, r.pickup_start_time.hour) for r in got] == [
        (None, "y", 4), ("a", "z", 3), ("b", None, 5), ("b", "x", 1), ("b", "x", 2)]
