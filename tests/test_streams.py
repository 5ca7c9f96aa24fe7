import json
import os
import time

import pytest

from tripflow.layout import Layout
from tripflow.schemas import RAW_TRIP
from tripflow.sources.drops import read_drop_stream
from tripflow.streaming import runner


def test_files_much_older_than_the_newest_are_read_after_a_restart(spark, tmp_path):
    """Drops arrive out of order; none may be skipped for its age."""
    def drop(name, days_old):
        path = tmp_path / "drop" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(json.dumps({RAW_TRIP.fieldNames()[1]: name}) + "\n")
        then = time.time() - days_old * 86_400
        os.utime(path, (then, then))

    def run():
        (read_drop_stream(spark, str(tmp_path / "drop")).writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination())
        return sorted(r[1] for r in spark.read.parquet(str(tmp_path / "out")).select(*RAW_TRIP.fieldNames()).collect())

    drop("new.json", 0)
    assert run() == ["new.json"]
    drop("old.json", 30)
    drop("older.json", 400)
    assert run() == ["new.json", "old.json", "older.json"]


def test_many_small_drops_leave_few_files_and_every_row(spark, tmp_path):
    """The streams that follow take a number of files per batch, whatever the files hold."""
    drop = tmp_path / "drop"
    drop.mkdir()
    for i in range(600):
        (drop / f"{i}.json").write_text(json.dumps({"VendorID": i}) + "\n")
    layout = Layout(spark, str(tmp_path / "chain")).prepare()
    runner.catch_up_ingest(layout, drop_path=str(drop))
    stored = layout.read_bronze(["files"])
    assert sorted(r[0] for r in stored.select("VendorID").collect()) == list(range(600))
    assert stored.select("_metadata.file_path").distinct().count() <= spark.sparkContext.defaultParallelism
