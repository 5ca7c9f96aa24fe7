"""Drive the chain's streams: catch-up runs, continuous runs and restarts.

A catch-up run starts each stream with ``availableNow``: it takes all input
present at its start, in as many batches as its caps allow, and stops by
itself. The two ingests run at once (each into its own bronze sink); silver
starts after them and gold after silver. A second catch-up run with no new
input finds nothing to do and writes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.layout import Layout
from tripflow.streaming import jobs
from tripflow.streaming.reads import ReadLog


def wait(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for catch-up streams to stop by themselves; stop them all on failure.

    They may take any time unless the caller gives a ``timeout`` in seconds.
    """
    deadline = time.time() + timeout if timeout else None
    try:
        for q in queries:
            if deadline is None:
                q.awaitTermination()
            elif not q.awaitTermination(max(1.0, deadline - time.time())):
                raise TimeoutError(f"stream {q.name} did not finish within {timeout} s")
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def catch_up_ingest(layout: Layout, *, drop_path: str | None = None, topic_log: str | None = None,
                    topic: str = jobs.DEFAULT_TOPIC, color: str = jobs.DEFAULT_COLOR,
                    max_files: int | None = jobs.DEFAULT_MAX_FILES, topic_max_files: int | None = None,
                    max_records: int | None = jobs.DEFAULT_MAX_OFFSETS,
                    pattern: str = "*.json", timeout: float | None = None) -> None:
    """Run the feeds that are given, at once, until each has taken all its input."""
    layout.prepare()
    queries = []
    if drop_path:
        queries.append(jobs.start_file_ingest(layout, drop_path, color=color, max_files=max_files,
                                              available_now=True, pattern=pattern))
    if topic_log:
        queries.append(jobs.start_message_ingest(layout, topic=topic, color=color, log_path=topic_log,
                                                 max_offsets=max_records, max_files=topic_max_files, available_now=True))
    wait(queries, timeout)


def catch_up_refine(layout: Layout, *, silver_max_files: int | None = None,
                    gold_max_files: int | None = None, watermark: str | None = None,
                    fail_after_changes: int | None = None, timeout: float | None = None) -> None:
    """Run silver, then gold, each until caught up."""
    layout.prepare()
    wait([jobs.start_silver(layout, max_files=silver_max_files, available_now=True)], timeout)
    wait([jobs.start_gold(layout, max_files=gold_max_files, watermark=watermark, available_now=True,
                            fail_after_changes=fail_after_changes)], timeout)


def catch_up(layout: Layout, *, drop_path: str | None = None, topic_log: str | None = None,
             topic: str = jobs.DEFAULT_TOPIC, color: str = jobs.DEFAULT_COLOR,
             max_files: int | None = jobs.DEFAULT_MAX_FILES, topic_max_files: int | None = None,
             silver_max_files: int | None = None, gold_max_files: int | None = None,
             pattern: str = "*.json", timeout: float | None = None) -> None:
    """All four streams, each once over all available input, then stop."""
    catch_up_ingest(layout, drop_path=drop_path, topic_log=topic_log, topic=topic, color=color,
                    max_files=max_files, topic_max_files=topic_max_files, pattern=pattern,
                    timeout=timeout)
    catch_up_refine(layout, silver_max_files=silver_max_files, gold_max_files=gold_max_files,
                    timeout=timeout)


def capped_load(layout: Layout, *, drop_path: str, topic_log: str, max_files: int = jobs.DEFAULT_MAX_FILES,
                max_records: int = jobs.DEFAULT_MAX_OFFSETS, silver_max_files: int | None = None,
                gold_max_files: int | None = None) -> DataFrame:
    """Load a backlog through all four streams in capped batches and report their reads.

    Returns per stream its cap, the rows it took from its source, the batches
    that read input, and the most files in one batch; for ``messages`` the cap
    and the largest batch count records. A load that was stopped goes on where it
    was, and the report then covers the rest.
    """
    spark = layout.spark
    caps = {"files": max_files, "messages": max_records,
            "silver": jobs.silver_cap(spark, silver_max_files), "gold": jobs.gold_cap(spark, gold_max_files)}
    with ReadLog(spark) as log:
        catch_up_ingest(layout, drop_path=drop_path, topic_log=topic_log, max_files=max_files, max_records=max_records)
        catch_up_refine(layout, silver_max_files=caps["silver"], gold_max_files=caps["gold"])
    names = {"files": "ingest_files", "messages": "ingest_messages", "silver": "etl_silver", "gold": "etl_gold"}
    rows = []
    for stream, cap in caps.items():
        read = log.totals[layout.query_name(names[stream])]
        rows.append((stream, cap, read["rows"], read["batches"], read["most_rows" if stream == "messages" else "most_files"]))
    return spark.createDataFrame(rows, "stream string, cap long, rows_read long, batches long, largest_batch long")


def run_continuous(layout: Layout, *, drop_path: str | None = None, topic_log: str | None = None,
                   topic: str = jobs.DEFAULT_TOPIC, interval: str = jobs.DEFAULT_INTERVAL,
                   max_files: int | None = jobs.DEFAULT_MAX_FILES,
                   arrivals: Callable[[], bool] | None = None, poll_seconds: float = 1.0,
                   timeout: float | None = None) -> None:
    """Keep all four streams running on a fixed trigger while input arrives.

    ``arrivals`` is called between polls to deliver more input and returns
    False once nothing more will come. The streams are then drained in chain
    order and stopped; they stop only here, when asked. Without ``arrivals`` they
    run until one of them fails or the call is interrupted. A ``timeout`` in
    seconds that passes while input may still come raises ``TimeoutError``.
    """
    layout.prepare()
    queries = []
    try:
        if drop_path:
            queries.append(jobs.start_file_ingest(layout, drop_path, max_files=max_files, trigger=interval))
        if topic_log:
            queries.append(jobs.start_message_ingest(layout, topic=topic, log_path=topic_log, trigger=interval))
        silver = jobs.start_silver(layout, trigger=interval)
        gold = jobs.start_gold(layout, trigger=interval)
        queries += [silver, gold]
        deadline = time.time() + timeout if timeout else None
        more = True
        while more:
            if deadline and time.time() > deadline:
                raise TimeoutError(f"input was still arriving after {timeout} s")
            more = arrivals() if arrivals else True
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            time.sleep(poll_seconds)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
