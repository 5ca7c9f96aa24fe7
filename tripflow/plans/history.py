"""The full demo from the CSV history, run through the real streams.

The history is staged into the feeds by the staging jobs, the streams ingest
what was staged, and silver and gold follow, each stream in catch-up mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.layout import FEEDS, Layout
from tripflow.operators import messages
from tripflow.plans.jobs import history_rows, table
from tripflow.session import new_work_dir
from tripflow.sinks.files import write_range_files
from tripflow.sinks.topic import publish_records
from tripflow.sources.topic import DEFAULT_TOPIC
from tripflow.sources.zones import load_zones
from tripflow.streaming import runner

# Staged file count for these runs; the totals do not depend on it.
DEFAULT_STAGED_FILES = 1000
# Staged files sit in one sub-folder per pickup range.
STAGED_PATTERN = "*/*.json"


def layout_with_zones(spark: SparkSession, tables_dir: str, name: str, feeds: tuple[str, ...] = FEEDS) -> Layout:
    """A fresh chain whose zone table is loaded from the zone lookup."""
    layout = Layout(spark, new_work_dir(spark, name), feeds)
    load_zones(spark, table(spark, tables_dir, "zone_lookup"), layout.table("zones"))
    return layout.prepare()


def stage_files(spark: SparkSession, tables_dir: str, folder: str, n_files: int = DEFAULT_STAGED_FILES) -> str:
    """Stage the 2016-2019 history as pickup-range JSON files in ``folder``."""
    return write_range_files(history_rows(spark, tables_dir), folder, n_files)


def stage_messages(spark: SparkSession, tables_dir: str, log: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Encode the 2016-2019 history, check the encoding, publish in pickup order."""
    rows = history_rows(spark, tables_dir)
    messages.check_round_trip(rows)
    encoded = messages.encode_messages(rows, keep=("tpep_pickup_datetime",))
    return publish_records(encoded, log, topic, order_col="tpep_pickup_datetime")


def history_to_gold_job(spark: SparkSession, tables_dir: str, n_files: int = DEFAULT_STAGED_FILES) -> DataFrame:
    """Stage the 2016-2019 history as files, ingest them, refine to silver and gold."""
    layout = layout_with_zones(spark, tables_dir, "history-gold")
    drop = stage_files(spark, tables_dir, f"{layout.root}/staged/drop", n_files)
    runner.catch_up(layout, drop_path=drop, pattern=STAGED_PATTERN)
    return layout.gold().read()


def history_dual_feed_gold_job(spark: SparkSession, tables_dir: str,
                               n_files: int = DEFAULT_STAGED_FILES) -> DataFrame:
    """Stage the history into both feeds, ingest both at once, refine to gold.

    Every trip arrives twice, once per feed, so every total is doubled.
    """
    layout = layout_with_zones(spark, tables_dir, "history-dual")
    log = f"{layout.root}/staged/topic"
    drop = stage_files(spark, tables_dir, f"{layout.root}/staged/drop", n_files)
    stage_messages(spark, tables_dir, log)
    runner.catch_up(layout, drop_path=drop, topic_log=log, pattern=STAGED_PATTERN)
    return layout.gold().read()
