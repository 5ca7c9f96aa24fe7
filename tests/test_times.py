import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.times import hour_bucket, in_pickup_range, parse_date, parse_timestamp, trip_minutes


def _one(spark, pickup, dropoff):
    df = spark.createDataFrame([(pickup, dropoff)], "p string, d string")
    t = df.select(parse_timestamp("p").alias("pt"), parse_timestamp("d").alias("dt"))
    return t.select("pt", "dt", trip_minutes("pt", "dt").alias("m"),
                    in_pickup_range("pt").alias("in_range")).first()


def _bucket(spark, pickup):
    df = spark.createDataFrame([(pickup,)], "p string")
    return df.select(hour_bucket(parse_timestamp("p")).alias("w")).first().w


def test_minutes_round_half_away_from_zero(spark):
    assert _one(spark, "2016-01-01 00:00:00", "2016-01-01 00:00:30").m == 1.0
    assert _one(spark, "2016-01-01 00:00:00", "2016-01-01 00:02:30").m == 3.0
    assert _one(spark, "2016-01-01 00:00:30", "2016-01-01 00:00:00").m == -1.0
    assert _one(spark, "2016-01-01 00:00:00", "2016-01-01 00:00:29").m == 0.0
    assert _one(spark, "2016-01-01 00:00:00", "garbage").m is None


def test_fractions_are_cut_toward_the_past(spark):
    r = _one(spark, "2016-01-01 00:00:00.900", "2016-01-01 00:00:30.100")
    assert r.m == 1.0  # 30 whole seconds


def test_range_bounds_are_exclusive(spark):
    assert not _one(spark, "2015-12-31 23:59:59", None).in_range
    assert _one(spark, "2015-12-31 23:59:59.250", None).in_range
    assert _one(spark, "2016-01-01 00:00:00", None).in_range
    assert _one(spark, "2020-12-31 23:59:59", None).in_range
    assert not _one(spark, "2021-01-01 00:00:00", None).in_range
    assert _one(spark, "n/a", None).in_range is None


def test_hour_buckets_are_half_open(spark):
    a = _bucket(spark, "2016-01-01 00:59:59")
    b = _bucket(spark, "2016-01-01 01:00:00")
    assert a.start == dt.datetime(2016, 1, 1, 0) and a.end == dt.datetime(2016, 1, 1, 1)
    assert b.start == dt.datetime(2016, 1, 1, 1)


def test_odd_strings(spark):
    # Made-up time strings in the shapes the feeds deliver.
    vals = [" 2016-05-24 21:08:48 ", "2018-09-29T22:40:11", "2018-06-06", "03/04/2019 01:44:47 PM",
            "", "NULL", "2019-02-30 10:00:00", "2018-07-14 09:12:44,2018-07-14 09:31:02,1", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select(parse_timestamp("s").alias("t"), parse_date("s").alias("d")).collect()
    assert got[0].t == dt.datetime(2016, 5, 24, 21, 8, 48)
    assert got[1].t == dt.datetime(2018, 9, 29, 22, 40, 11)
    assert got[2].t == dt.datetime(2018, 6, 6)
    assert all(r.t is None for r in got[3:])
    assert got[7].d == dt.date(2018, 7, 14)
    assert got[3].d is None and got[6].d is None


def test_session_is_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.range(1).select(F.lit("2016-01-01 00:00:00").cast("timestamp").cast("long")).first()[0] \
        == 1451606400
