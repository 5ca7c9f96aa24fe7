import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators import replay
from tripflow.operators.ordering import ordered_positions, running_max_before
from tripflow.operators.upsert import DuplicateKeyError, change_rows, keyed_upsert, latest_images
from tripflow.schemas import GOLD
from tripflow.sinks.gold_table import GoldTable

H = dt.datetime(2016, 1, 1)


def gold_rows(spark, rows):
    return spark.createDataFrame(rows, GOLD)


def row(borough, zone, hour, p, d=1.0, m=1.0, a=1.0):
    return ("yellow", H + dt.timedelta(hours=hour), H + dt.timedelta(hours=hour + 1), borough, zone, p, d, m, a)


def test_upsert_replaces_inserts_and_keeps(spark):
    target = gold_rows(spark, [row("N", "A", 0, 1), row("N", None, 0, 2), row("S", "B", 1, 3)])
    source = gold_rows(spark, [row("N", None, 0, 20), row("S", "C", 1, 30)])
    out = {(r.pickup_borough, r.pickup_zone): r.total_passengers for r in keyed_upsert(target, source).collect()}
    assert out == {("N", "A"): 1, ("N", None): 20, ("S", "B"): 3, ("S", "C"): 30}


def test_upsert_binds_columns_by_name(spark):
    target = gold_rows(spark, [row("N", "A", 0, 1)])
    source = gold_rows(spark, [row("N", "A", 0, 5, d=7.0)]).select(*reversed(GOLD.fieldNames()))
    got = keyed_upsert(target, source).first()
    assert got.total_passengers == 5 and got.total_distance == 7.0


def test_upsert_rejects_repeated_keys(spark):
    target = gold_rows(spark, [row("N", "A", 0, 1)])
    source = gold_rows(spark, [row("N", None, 0, 1), row("N", None, 0, 2)])
    with pytest.raises(DuplicateKeyError):
        keyed_upsert(target, source)


def test_change_rows(spark):
    target = gold_rows(spark, [row("N", "A", 0, 1), row("S", "B", 0, 9)])
    source = gold_rows(spark, [row("N", "A", 0, 1), row("N", "Z", 0, 4)])
    got = sorted((r.pickup_zone, r._change_type, r.total_passengers, r._commit_version)
                 for r in change_rows(target, source, 7).collect())
    assert got == [("A", "update_postimage", 1, 7), ("A", "update_preimage", 1, 7), ("Z", "insert", 4, 7)]


def test_latest_images_ignores_preimages(spark):
    feed = change_rows(gold_rows(spark, []), gold_rows(spark, [row("N", None, 0, 1)]), 1).unionByName(
        change_rows(gold_rows(spark, [row("N", None, 0, 1)]), gold_rows(spark, [row("N", None, 0, 5)]), 2))
    assert [r.total_passengers for r in latest_images(feed).collect()] == [5]


def test_ordered_positions_match_a_sort(spark):
    random.seed(3)
    vals = [(random.choice([None, "a", "b", "c", "é", "B"]), i) for i in range(500)]
    df = spark.createDataFrame(vals, "k string, i int").distinct()
    got = ordered_positions(df, ["k", "i"], "pos").orderBy("pos").collect()
    want = sorted(set(vals), key=lambda t: (t[0] is not None, (t[0] or "").encode("utf-8"), t[1]))
    assert [(r.k, r.i) for r in got] == want
    assert [r.pos for r in got] == list(range(1, len(want) + 1))


def test_running_max_before(spark):
    vals = [(i, random.randint(0, 1000)) for i in range(1, 300)]
    df = spark.createDataFrame(vals, "b long, v long")
    got = {r.b: r.m for r in running_max_before(df, "b", "v", "m", partitions=7).collect()}
    best = None
    for b, v in vals:
        assert got[b] == best
        best = v if best is None else max(best, v)


def test_batches_committed_together_equal_single_commits(spark, tmp_path):
    batches = {1: [row("N", "A", 0, 1), row("N", None, 0, 2)], 2: [row("N", None, 0, 5)], 4: [row("N", "A", 0, 1), row("S", "B", 800, 3)]}
    emitted = reduce(DataFrame.unionByName, [gold_rows(spark, rows).withColumns({"batch_id": F.lit(b).cast("long"), "batch_time": F.lit(H)})
                                             for b, rows in batches.items()])
    one, all_at_once = (GoldTable(spark, f"{tmp_path}/{n}/gold", f"{tmp_path}/{n}/changes").create() for n in ("one", "all"))
    for b, rows in batches.items():
        one.commit(gold_rows(spark, rows), b)

    def state(table):
        return (sorted(map(str, table.read().collect())), sorted(map(str, table.read_changes().drop("_commit_timestamp").collect())))

    all_at_once.commit_batches(emitted.where("batch_id = 1"))
    all_at_once.commit_batches(emitted.where("batch_id > 1"))
    assert state(all_at_once) == state(one) and all_at_once.versions() == [1, 2, 4]
    all_at_once.commit_batches(emitted)
    assert state(all_at_once) == state(one)


def _drops(spark, files):
    # Made-up dropped files: (file name, arrival second, [(pickup, passengers), ...]).
    rows = []
    for name, sec, trips in files:
        for pickup, pax in trips:
            rows.append((name, dt.datetime(2021, 2, 1) + dt.timedelta(seconds=sec), 1, pickup,
                         pickup, pax, 1.0, 1, "N", 1, 1, 1, 1.0, 0.0, 0.5, 0.0, 0.0, 0.3, 2.0, None))
    schema = ("file_name string, file_time timestamp, VendorID int, tpep_pickup_datetime string, "
              "tpep_dropoff_datetime string, passenger_count int, trip_distance double, RatecodeID int, "
              "store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type int, "
              "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
              "improvement_surcharge double, total_amount double, congestion_surcharge double")
    return spark.createDataFrame(rows, schema)


def _zones(spark):
    from tripflow.sources.zones import type_zones
    return type_zones(spark.createDataFrame([("1", "N", "A", "x")], "LocationID string, Borough string, "
                                                                    "Zone string, service_zone string"))


FILES = [
    ("f2", 20, [("2016-03-01 10:05:00", 1), ("2016-03-01 10:10:00", None)]),
    ("f1", 10, [("2016-03-01 10:00:00", 2), ("2016-03-02 12:00:00", 3), ("garbage", 1)]),
    ("f3", 30, [("2016-03-01 10:20:00", 4), ("2016-03-05 09:00:00", 5)]),
    ("f4", 40, [("2016-03-01 11:00:00", 6)]),
]


def test_replay_matches_brute_force(spark):
    silver_b = replay.silver_by_batch(_drops(spark, FILES), _zones(spark))
    running = {(r.batch_id, r.pickup_start_time.hour, r.pickup_start_time.day): r.total_passengers
               for r in replay.running_totals(replay.batch_totals(silver_b)).collect()}
    # Arrival order is f1, f2, f3, f4; batch b emits groups it touched with totals over batches 1..b.
    assert running == {(1, 10, 1): 2, (1, 12, 2): 3, (2, 10, 1): 3, (3, 10, 1): 7, (3, 9, 5): 5,
                       (4, 11, 1): 6}
    feed = replay.change_feed(replay.running_totals(replay.batch_totals(silver_b)))
    summary = {r._commit_version: (r.inserts, r.update_preimages, r.update_postimages)
               for r in replay.change_summary(feed).collect()}
    assert summary == {1: (2, 0, 0), 2: (0, 1, 1), 3: (1, 1, 1), 4: (1, 0, 0)}


def test_watermark_drops_rows_a_day_behind(spark):
    files = [("f1", 10, [("2016-03-05 10:00:00", 1)]),
             ("f2", 20, [("2016-03-04 10:30:00", 2), ("2016-03-04 09:59:00", 4), ("2016-03-01 00:00:00", 8)])]
    silver_b = replay.silver_by_batch(_drops(spark, files), _zones(spark))
    got = {r.pickup_start_time: r.total_passengers for r in replay.watermarked_totals(silver_b).collect()}
    # Watermark of batch 2: 2016-03-05 10:00 minus one day; hour 10:00-11:00 on 03-04 ends after it.
    assert got == {dt.datetime(2016, 3, 5, 10): 1, dt.datetime(2016, 3, 4, 10): 2}
    no_mark = replay.batch_totals(silver_b).agg(F.sum("total_passengers")).first()[0]
    assert no_mark == 15
