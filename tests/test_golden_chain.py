import os
import tempfile

import pytest
from pyspark.sql import functions as F

from golden import AFTER_BATCH_0, AFTER_BATCH_1, SILVER_MINUTES, as_map, bronze_df, write_drop_files, zones_df
from tripflow.fs import count_files
from tripflow.layout import Layout
from tripflow.operators.gold import busy_zone_report, hourly_zone_totals
from tripflow.operators.silver import silver_rejects, to_silver
from tripflow.schemas import SILVER_COLUMNS
from tripflow.sinks.gold_table import GoldTable
from tripflow.streaming import jobs, runner


def test_silver_rows_and_minutes(spark):
    silver = to_silver(bronze_df(spark), zones_df(spark))
    assert silver.columns == SILVER_COLUMNS
    got = {r.id: r.trip_minutes for r in silver.collect()}
    assert got == SILVER_MINUTES


def test_rejects_cover_the_rest(spark):
    rej = {r.id: r.reason for r in silver_rejects(bronze_df(spark), zones_df(spark)).collect()}
    assert rej == {"t4": "pickup_out_of_range", "t5": "pickup_out_of_range", "t6": "pickup_zone_unknown",
                   "t7": "dropoff_zone_unknown", "t8": "pickup_time_invalid"}


def test_batch_gold_matches_hand_totals(spark):
    gold0 = hourly_zone_totals(to_silver(bronze_df(spark, 0), zones_df(spark)))
    assert as_map(gold0.collect()) == AFTER_BATCH_0
    gold = hourly_zone_totals(to_silver(bronze_df(spark), zones_df(spark)))
    assert as_map(gold.collect()) == AFTER_BATCH_1
    assert busy_zone_report(gold0).count() == 0
    assert [r.total_passengers for r in busy_zone_report(gold).collect()] == [101]


def test_gold_table_upsert_and_changes(spark):
    root = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    table = GoldTable(spark, f"{root}/gold", f"{root}/changes").create()
    zones = zones_df(spark)
    silver0 = to_silver(bronze_df(spark, 0), zones)
    silver_all = to_silver(bronze_df(spark), zones)
    # Batch 1 emits the cumulative totals of the groups it touched.
    all_totals = hourly_zone_totals(silver_all).alias("a")
    touched = hourly_zone_totals(to_silver(bronze_df(spark, 1), zones)).alias("b")
    keys = ["pickup_borough", "pickup_zone", "pickup_start_time"]
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    running1 = all_totals.join(touched, cond[0] & cond[1] & cond[2], "left_semi")
    assert table.commit(hourly_zone_totals(silver0), 1)
    assert as_map(table.read().collect()) == AFTER_BATCH_0
    assert table.commit(running1, 2)
    assert as_map(table.read().collect()) == AFTER_BATCH_1
    # A replay of version 2 keeps its stored changes and leaves gold unchanged.
    assert not table.commit(running1, 2)
    assert as_map(table.read().collect()) == AFTER_BATCH_1
    kinds = {(r._commit_version, r._change_type): r["count"] for r in
             table.read_changes(0).groupBy("_commit_version", "_change_type").count().collect()}
    assert kinds == {(1, "insert"): 3, (2, "update_preimage"): 2, (2, "update_postimage"): 2}


def test_restart_after_changes_stored_but_gold_not_updated(spark):
    root = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    layout = Layout(spark, root)
    zones_df(spark).write.parquet(layout.table("zones"))
    drop = os.path.join(root, "drop")
    write_drop_files(drop)
    runner.catch_up_ingest(layout, drop_path=drop, max_files=1)
    runner.wait([jobs.start_silver(layout, max_files=1, available_now=True)])
    failed = False
    try:
        runner.wait([jobs.start_gold(layout, max_files=1, available_now=True, fail_after_changes=2)])
    except Exception:
        failed = True
    assert failed
    assert layout.gold().versions() == [1, 2]
    runner.wait([jobs.start_gold(layout, max_files=1, available_now=True)])
    assert as_map(layout.gold().read().collect()) == AFTER_BATCH_1
    assert layout.gold().read_changes(0).count() == 3 + 4


def test_a_replay_restores_a_month_that_a_crash_emptied(spark, tmp_path):
    table = GoldTable(spark, f"{tmp_path}/gold", f"{tmp_path}/changes").create()
    zones = zones_df(spark)
    whole = hourly_zone_totals(to_silver(bronze_df(spark), zones))
    first = F.col("pickup_start_time") == F.lit("2016-01-01 00:00:00").cast("timestamp")
    table.commit(whole.where(~first), 1)
    table.commit(whole.where(first), 2)
    # The crash: version 2 is stored, but its month has lost all its files.
    month = next(p for p in table.data_paths() if "2016-01" in p)
    for name in os.listdir(month):
        os.remove(os.path.join(month, name))
    spark.catalog.refreshByPath(month)
    assert table.read().count() == 1
    assert not table.commit(whole.where(first), 2)
    assert as_map(table.read().collect()) == AFTER_BATCH_1


def test_compaction_keeps_rows_in_fewer_files(spark, tmp_path):
    table = GoldTable(spark, f"{tmp_path}/gold", f"{tmp_path}/changes").create()
    table.commit(hourly_zone_totals(to_silver(bronze_df(spark), zones_df(spark))), 1, spread=8)
    before = table.snapshot().files
    table.compact()
    assert as_map(table.read().collect()) == AFTER_BATCH_1
    assert sum(count_files(spark, p) for p in table.data_paths()) == table.snapshot().files == 2 <= before


@pytest.mark.parametrize("max_files", [1, 3, 8])
def test_gold_compacts_itself_and_keeps_its_history(spark, tmp_path, max_files):
    table = GoldTable(spark, f"{tmp_path}/gold", f"{tmp_path}/changes", max_files).create()
    hours = spark.range(24 * 366 * 2).selectExpr(
        "'yellow' AS color", "timestamp_seconds(1451606400 + id * 3600) AS pickup_start_time",
        "timestamp_seconds(1451606400 + id * 3600 + 3600) AS pickup_end_time", "'N' AS pickup_borough", "'A' AS pickup_zone",
        "id AS total_passengers", "1.0D AS total_distance", "1.0D AS total_minutes", "1.0D AS total_amount")
    for version in range(1, 6):
        table.commit(hours.where(F.col("total_passengers") % 5 < version), version, spread=4)
        assert table.snapshot().files <= max_files
    assert table.read().exceptAll(hours).count() == hours.exceptAll(table.read()).count() == 0
    assert [s.version for s in table.snapshots()] == [0, 1, 2, 3, 4, 5]
    table.restore(2)
    assert table.read().exceptAll(hours.where("total_passengers % 5 < 2")).count() == 0
    assert table.read().count() == hours.where("total_passengers % 5 < 2").count()


def _loaded(spark, root):
    """A chain whose bronze holds the golden trips, one dropped file each batch."""
    layout = Layout(spark, str(root))
    zones_df(spark).write.parquet(layout.table("zones"))
    drop = os.path.join(root, "drop")
    write_drop_files(drop)
    runner.catch_up_ingest(layout, drop_path=drop, max_files=1)
    return layout


def test_layers_are_tables_of_the_catalog_and_a_reset_empties_them(spark, tmp_path):
    layout = _loaded(spark, tmp_path)
    runner.catch_up_refine(layout)
    layout.register("golden_trips")
    names = ["zones_bronze", "tripdata_bronze", "tripdata_silver", "tripdata_gold"]
    count = lambda: [spark.table(f"golden_trips.{n}").count() for n in names]
    assert count() == [3, 11, 6, 3]
    assert as_map(spark.table("golden_trips.tripdata_gold").collect()) == AFTER_BATCH_1
    assert layout.reset("silver") == ["silver", "gold"]
    layout.register("golden_trips")
    assert count() == [3, 11, 0, 0]
    runner.catch_up_refine(layout)
    assert as_map(layout.gold().read().collect()) == AFTER_BATCH_1


def test_a_watermark_releases_hours_of_the_gold_stream(spark, tmp_path):
    layout = _loaded(spark, tmp_path)
    runner.wait([jobs.start_silver(layout, max_files=1, available_now=True)])
    gold = jobs.start_gold(layout, max_files=1, watermark="1 day", available_now=True)
    runner.wait([gold])
    state = [p["stateOperators"][0] for p in gold.recentProgress if p["stateOperators"]]
    assert sum(s["numRowsRemoved"] for s in state) == 2
    assert state[-1]["numRowsTotal"] == 1
    # The released hours of 2016 stay in gold.
    assert layout.gold().read().count() == 3
