"""What each stream reads, batch by batch: rows and files."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

_PREFIX = "read_"


def observed(frame: DataFrame, name: str) -> DataFrame:
    """A file stream that reports the rows and files of every batch in its progress.

    The file names of a batch are gathered to count them; the cap on files
    bounds them. ``name`` must be unique within a query.
    """
    return (frame.select("*", F.col("_metadata.file_path").alias("_read_from"))
            .observe(_PREFIX + name, F.count(F.lit(1)).alias("rows"), F.size(F.collect_set("_read_from")).alias("files"))
            .drop("_read_from"))


class ReadLog(StreamingQueryListener):
    """Adds up the reads of the streams of a session, by stream name.

    Use it as a context: it listens within the block and, when the block ends
    without an error, waits for the last reports of streams that have stopped.
    """

    def __init__(self, spark, wait_seconds: float = 60):
        self._spark = spark
        self._wait = wait_seconds
        self._names: dict[str, str] = {}
        self._running: set[str] = set()
        self._change = threading.Condition()
        #: Per stream: rows, batches that read input, and most rows and files in a batch.
        self.totals: dict[str, dict[str, int]] = {}

    def __enter__(self) -> "ReadLog":
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, kind, error, trace) -> None:
        try:
            if kind is None:
                with self._change:
                    if not self._change.wait_for(lambda: not self._running, self._wait):
                        raise TimeoutError(f"no last report of the streams {sorted(self._names[r] for r in self._running)}")
        finally:
            self._spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        with self._change:
            self._names[str(event.runId)] = event.name
            self._running.add(str(event.runId))
            self.totals.setdefault(event.name, {"rows": 0, "batches": 0, "most_rows": 0, "most_files": 0})

    def onQueryProgress(self, event) -> None:
        reads = [row for name, row in event.progress.observedMetrics.items() if name.startswith(_PREFIX)]
        rows, files = sum(r["rows"] for r in reads), sum(r["files"] for r in reads)
        if not rows:
            return
        with self._change:
            total = self.totals[self._names[str(event.progress.runId)]]
            total["rows"] += rows
            total["batches"] += 1
            total["most_rows"] = max(total["most_rows"], rows)
            total["most_files"] = max(total["most_files"], files)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._change:
            self._running.discard(str(event.runId))
            self._change.notify_all()
