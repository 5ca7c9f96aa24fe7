"""The gold stream replayed in batch, one dropped file per micro-batch.

A streaming run that reads dropped files one per batch, in order of arrival,
upserts each batch's touched groups into gold. Its emissions, its change feed
and its watermark behaviour are fixed by that order, so they can be computed
in one batch job: number the files, total silver per (batch, group), and take
running sums per group over batches with a window. The window is partitioned
by group, so no task sees more than one group's batches; partial sums per
(batch, group) are taken before any shuffle.

``batch_id`` is the file's 1-based position in ascending (file_time,
file_name); it is also the version of the changes it commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import hour_bucket
from tripflow.operators.bronze import DEFAULT_COLOR, align_to_bronze
from tripflow.operators.gold import GROUP_COLUMNS, hourly_zone_totals
from tripflow.operators.ordering import ordered_positions, running_max_before, running_sums
from tripflow.operators.silver import small_enough_to_broadcast, to_silver
from tripflow.schemas import (
    GOLD_CHANGE_COLUMNS,
    GOLD_COLUMNS,
    GOLD_KEYS,
    GOLD_MEASURES,
    INSERT,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)

DEFAULT_DELAY = "1 day"
DEFAULT_LOSS_DELAYS = (1, 24, 168, 720)
BATCH_TABLE_BROADCAST_LIMIT = 1_000_000


def number_files(drops: DataFrame, time_col: str = "file_time", name_col: str = "file_name") -> DataFrame:
    """One row per dropped file: file_time, file_name and its batch_id from 1."""
    files = drops.select(time_col, name_col).distinct()
    return ordered_positions(files, [time_col, name_col], "batch_id")


def with_batch(drops: DataFrame, time_col: str = "file_time", name_col: str = "file_name") -> DataFrame:
    """Dropped rows with the batch_id and batch_time of the file they came in."""
    files = number_files(drops, time_col, name_col).withColumnRenamed(time_col, "batch_time")
    files = files.withColumnRenamed(name_col, "_file")
    if small_enough_to_broadcast(files, BATCH_TABLE_BROADCAST_LIMIT):
        files = F.broadcast(files)
    cond = (drops[time_col] == files["batch_time"]) & (drops[name_col] == files["_file"])
    return drops.join(files, cond, "inner").drop("_file")


def silver_by_batch(drops: DataFrame, zones: DataFrame, color: str = DEFAULT_COLOR) -> DataFrame:
    """Silver rows of the dropped files, each with its batch_id and batch_time."""
    numbered = with_batch(drops)
    bronze = align_to_bronze(numbered, color, keep=("batch_id", "batch_time"))
    return to_silver(bronze, zones, keep=("batch_id", "batch_time"))


def batch_totals(silver_b: DataFrame) -> DataFrame:
    """Totals of each batch's own silver rows per gold group."""
    return hourly_zone_totals(silver_b, extra_keys=("batch_id", "batch_time"))


def running_totals(per_batch: DataFrame) -> DataFrame:
    """For each batch and each group it touched: the group's totals up to that batch."""
    w = Window.partitionBy(*GOLD_KEYS).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = {m: F.sum(m).over(w) for m in GOLD_MEASURES}
    cumulative["total_passengers"] = cumulative["total_passengers"].cast("long")
    return per_batch.withColumns(cumulative).select("batch_id", "batch_time", *GOLD_COLUMNS)


def change_feed(running: DataFrame, start_version: int = 0) -> DataFrame:
    """Change rows of the replay: an insert for a group's first batch, else a
    pre-image (totals before) and a post-image (totals after), even if equal."""
    w = Window.partitionBy(*GOLD_KEYS).orderBy("batch_id")
    measures = F.struct(*[F.col(m) for m in GOLD_MEASURES])
    prev = F.lag(measures).over(w)
    first = F.lag("batch_id").over(w).isNull()
    keys = [F.col(k) for k in GOLD_KEYS]

    def image(values, kind):
        return F.struct(*keys, *[values[m].alias(m) for m in GOLD_MEASURES], F.lit(kind).alias("_change_type"))

    staged = running.withColumns({"_prev": prev, "_first": first, "_cur": measures})
    images = F.when(F.col("_first"), F.array(image(F.col("_cur"), INSERT))).otherwise(
        F.array(image(F.col("_prev"), UPDATE_PREIMAGE), image(F.col("_cur"), UPDATE_POSTIMAGE)))
    return (
        staged.select("batch_id", "batch_time", F.inline(images))
        .withColumn("_commit_version", F.col("batch_id").cast("long"))
        .withColumn("_commit_timestamp", F.col("batch_time"))
        .where(F.col("_commit_version") >= F.lit(int(start_version)))
        .select(*GOLD_CHANGE_COLUMNS)
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Per version: how many inserts, pre-images and post-images it holds."""
    def n(kind):
        return F.count_if(F.col("_change_type") == F.lit(kind)).cast("long")

    return changes.groupBy("_commit_version").agg(
        n(INSERT).alias("inserts"),
        n(UPDATE_PREIMAGE).alias("update_preimages"),
        n(UPDATE_POSTIMAGE).alias("update_postimages"),
    )


def literal_merge(running: DataFrame) -> DataFrame:
    """Gold as a merge that never matches leaves it: every emission inserted."""
    return running.select(*GOLD_COLUMNS)


def latest_before(silver_b: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """For each batch the largest pickup_time of the batches before it, as ``seen_max``.

    Batches without silver rows are included if ``batches`` names them.
    """
    per_batch = silver_b.groupBy("batch_id").agg(F.max("pickup_time").alias("_batch_max"))
    if batches is not None:
        per_batch = batches.select("batch_id").join(per_batch, "batch_id", "left")
    return running_max_before(per_batch, "batch_id", "_batch_max", "seen_max").select("batch_id", "seen_max")


def _beside_rows(marks: DataFrame) -> DataFrame:
    return F.broadcast(marks) if small_enough_to_broadcast(marks, BATCH_TABLE_BROADCAST_LIMIT) else marks


def _counts(hour_end: Column, delay: Column) -> Column:
    """Whether a row is counted: nothing was seen before, or its hour ends after the watermark."""
    return F.col("seen_max").isNull() | (hour_end > F.col("seen_max") - delay)


def watermarked_totals(silver_b: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Final gold under an event-time watermark of ``delay``.

    The watermark of batch b is the largest pickup_time of batches before b,
    minus ``delay``; a row of batch b counts only when its hour ends after it.
    """
    rows = silver_b.join(_beside_rows(latest_before(silver_b)), "batch_id", "left")
    return hourly_zone_totals(rows.where(_counts(hour_bucket("pickup_time").end, F.expr(f"INTERVAL {delay}"))))


def _touched_groups(silver_b: DataFrame) -> DataFrame:
    """Silver rows per batch and gold group, as ``n``; ``hour_end`` says which hour."""
    return silver_b.groupBy("batch_id", *GROUP_COLUMNS, hour_bucket("pickup_time").end.alias("hour_end")).agg(
        F.count(F.lit(1)).alias("n"))


def state_sizes(silver_b: DataFrame, batches: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Groups that the gold aggregation holds after each batch, without and with a watermark.

    A watermark never falls, so a group enters the state with its first counted
    row and leaves it for good at the first batch whose watermark reaches the end
    of its hour. Running sums over these two events give the groups held.
    """
    marks = latest_before(silver_b, batches)
    touched = _touched_groups(silver_b).persist()
    after = F.expr(f"INTERVAL {delay}")
    groups = touched.join(_beside_rows(marks), "batch_id").groupBy(*GROUP_COLUMNS, "hour_end").agg(
        F.min("batch_id").alias("first"),
        F.min(F.when(_counts(F.col("hour_end"), after), F.col("batch_id"))).alias("first_counted"))
    # one row per hour of the pickup range, so one task can order them
    reached = marks.where("seen_max IS NOT NULL").groupBy(F.date_trunc("hour", F.col("seen_max") - after).alias("hour_end")).agg(
        F.min("batch_id").alias("batch_id"))
    hours = reached.unionByName(touched.select("hour_end", F.lit(None).cast("long").alias("batch_id")).distinct())
    released = hours.groupBy("hour_end").agg(F.min("batch_id").alias("batch_id")).select(
        "hour_end", F.min("batch_id").over(Window.orderBy(F.desc("hour_end"))).alias("released"))

    def event(batch: Column, held: int, watched: int) -> Column:
        return F.struct(batch.alias("batch_id"), F.lit(held).alias("held_groups"), F.lit(watched).alias("held_groups_watermark"))

    counted = F.col("first_counted").isNotNull()
    events = groups.join(released, "hour_end").select(F.inline(F.array(
        event(F.col("first"), 1, 0), event(F.col("first_counted"), 0, 1), event(F.when(counted, F.col("released")), 0, -1))))
    per_batch = events.where("batch_id IS NOT NULL").groupBy("batch_id").agg(
        F.sum("held_groups").alias("held_groups"), F.sum("held_groups_watermark").alias("held_groups_watermark"))
    sizes = (batches.select("batch_id").join(touched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("touched_groups")), "batch_id", "left")
             .join(per_batch, "batch_id", "left").fillna(0))
    return running_sums(sizes, "batch_id", ["held_groups", "held_groups_watermark"])


def watermark_loss(silver_b: DataFrame, delays: tuple[int, ...] = DEFAULT_LOSS_DELAYS) -> DataFrame:
    """Per watermark delay in hours: silver rows counted and dropped, and the groups this harms.

    All delays are tried in one pass over the row counts per batch and group.
    """
    rows = _touched_groups(silver_b).join(_beside_rows(latest_before(silver_b)), "batch_id", "left")
    sums = []
    for hours in delays:
        counted = _counts(F.col("hour_end"), F.expr(f"INTERVAL {int(hours)} HOURS"))
        sums += [F.sum(F.when(counted, F.col("n")).otherwise(0)).alias(f"kept_{hours}"),
                 F.sum(F.when(counted, 0).otherwise(F.col("n"))).alias(f"lost_{hours}")]
    groups = rows.groupBy(*GROUP_COLUMNS, "hour_end").agg(*sums)
    report = []
    for hours in delays:
        kept, lost = F.col(f"kept_{hours}"), F.col(f"lost_{hours}")
        report.append(F.struct(
            F.lit(int(hours)).alias("delay_hours"),
            F.coalesce(F.sum(kept), F.lit(0)).alias("counted_rows"),
            F.coalesce(F.sum(lost), F.lit(0)).alias("dropped_rows"),
            F.count_if((kept > 0) & (lost > 0)).alias("short_groups"),
            F.count_if((kept == 0) & (lost > 0)).alias("missing_groups")))
    return groups.agg(F.array(*report).alias("report")).select(F.inline("report"))
