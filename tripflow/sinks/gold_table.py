"""The gold table and its change feed, kept on plain Parquet.

* Gold rows lie in folders that are written once and never changed, cut by the
  month of the pickup hour. The newest ``_CURRENT-<n>`` file is a snapshot: it names
  the folder that holds each month now. An upsert writes the months its keys fall in
  anew and then adds a snapshot, so readers see all of it or nothing.
* Once a snapshot would take more than ``max_files`` files, gold is rewritten into
  few files first, cut by year or not at all if there are too many months.
* The change table (its own folder) holds ``_commit_version=<v>/`` folders,
  one per upsert, each written to a hidden staging folder and renamed into
  place, so a version appears whole or not at all, and only once.

``commit(source, version)`` is safe to repeat: when the version's changes are
already stored it does not recompute them (that would turn inserts into
updates), it rebuilds the months of that version from all stored changes. So gold
is only ever written by versions whose changes are stored first.
Gold is small whatever the input size (colors x zones x hours), so the months
of one batch are collected to choose what to rewrite.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import fs
from tripflow.operators.ordering import ordered_positions, running_sums
from tripflow.operators.replay import change_feed
from tripflow.operators.upsert import change_rows, check_unique_keys, keyed_upsert, latest_images
from tripflow.schemas import GOLD, GOLD_CHANGE_COLUMNS, GOLD_CHANGES, GOLD_COLUMNS, INSERT, UPDATE_POSTIMAGE

PART = "pickup_part"
VERSION_PREFIX = "_commit_version="
DEFAULT_MAX_FILES = 100
#: Leading characters of yyyy-MM that gold can be cut by: month, year, not at all.
CUTS = (7, 4, 0)


@dataclass(frozen=True)
class Snapshot:
    """Where each part of gold lies, and in how many files, after ``version``."""

    version: int = 0
    cut: int = CUTS[0]
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)

    @property
    def files(self) -> int:
        return sum(n for _, n in self.parts.values())


def part_of(cut: int, col: str = "pickup_start_time") -> F.Column:
    return F.concat(F.lit("p"), F.substring(F.date_format(F.col(col), "yyyy-MM"), 1, cut))


class GoldTable:
    """Keyed gold rows plus their versioned change feed."""

    def __init__(self, spark: SparkSession, path: str, changes_path: str, max_files: int = DEFAULT_MAX_FILES):
        self.spark = spark
        self.path = path.rstrip("/")
        self.changes_path = changes_path.rstrip("/")
        self.max_files = max_files

    # -------------------------------------------------------------- snapshots
    def create(self, cut: int = CUTS[0]) -> "GoldTable":
        """Start an empty table if there is none, cut by month unless ``cut`` says otherwise."""
        if fs.get_pointer(self.spark, self.path, "CURRENT") is None:
            self._publish(Snapshot(cut=cut))
        fs.mkdirs(self.spark, self.changes_path)
        return self

    def _publish(self, snapshot: Snapshot) -> None:
        fs.set_pointer(self.spark, self.path, "CURRENT", json.dumps(vars(snapshot)))

    def snapshot(self) -> Snapshot:
        text = fs.get_pointer(self.spark, self.path, "CURRENT")
        return Snapshot(**json.loads(text)) if text else Snapshot()

    def snapshots(self) -> list[Snapshot]:
        """The last snapshot of every version so far, in order of version."""
        found = {s.version: s for s in (Snapshot(**json.loads(t)) for t in fs.pointer_history(self.spark, self.path, "CURRENT"))}
        return [found[v] for v in sorted(found)]

    def restore(self, version: int) -> None:
        """Set gold back to its rows after ``version``; the change table stays as it is."""
        self._publish([s for s in self.snapshots() if s.version <= version][-1])

    def _folders(self, snapshot: Snapshot, parts: list[str] | None = None) -> list[str]:
        return [f"{self.path}/{folder}/{PART}={p}" for p, (folder, _) in snapshot.parts.items() if parts is None or p in parts]

    def data_paths(self) -> list[str]:
        """The folders that hold gold now."""
        return self._folders(self.snapshot())

    # -------------------------------------------------------------- reads
    def read(self, parts: list[str] | None = None) -> DataFrame:
        """Gold as readers see it, or some parts of it."""
        paths = self._folders(self.snapshot(), parts)
        return self.spark.read.schema(GOLD).parquet(*paths) if paths else self.spark.createDataFrame([], GOLD)

    def read_changes(self, start_version: int = 0) -> DataFrame:
        """Every change row from ``start_version`` on, inclusive."""
        return (
            self.spark.read.schema(GOLD_CHANGES).parquet(self.changes_path)
            .where(F.col("_commit_version") >= F.lit(int(start_version)))
            .select(*GOLD_CHANGE_COLUMNS)
        )

    def versions(self) -> list[int]:
        names = fs.list_names(self.spark, self.changes_path)
        return sorted(int(n[len(VERSION_PREFIX):]) for n in names if n.startswith(VERSION_PREFIX))

    def version_path(self, version: int) -> str:
        return f"{self.changes_path}/{VERSION_PREFIX}{int(version)}"

    def file_report(self) -> DataFrame:
        """Per version that changed gold: the rows of gold after it and the files that a reader takes.

        Versions are numbered from 1 in their order.
        """
        files = self.spark.createDataFrame([(s.version, s.files) for s in self.snapshots()], "_commit_version long, data_files long")
        grown = self.read_changes().groupBy("_commit_version").agg(F.count_if(F.col("_change_type") == INSERT).alias("gold_rows"))
        sums = running_sums(grown.join(files, "_commit_version"), "_commit_version", ["gold_rows"])
        return ordered_positions(sums, ["_commit_version"], "version").select(F.col("version").cast("long").alias("version"), "gold_rows", "data_files")

    # -------------------------------------------------------------- writes
    def commit(self, source: DataFrame, version: int, check: bool = True, spread: int | None = None) -> bool:
        """Upsert ``source`` as ``version``; False when the version was a replay.

        ``spread`` tasks write the rows if given, else few files are written.
        """
        if fs.exists(self.spark, self.version_path(version)):
            self.rebuild_from_changes(version)
            return False
        self._apply(version, self.record_changes(source, version, check), spread)
        return True

    def commit_batches(self, emitted: DataFrame) -> None:
        """Upsert the totals of many batches in the order of their ``batch_id``, from 1.

        Every batch is a version with the changes of its own upsert, as if it had been
        committed alone at its ``batch_time``. A batch whose version is stored is a
        replay: its changes are kept as they are and gold stays the same.
        """
        first = emitted.agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        before = self.read().withColumns({"batch_id": F.lit(0).cast("long"), "batch_time": F.lit(None).cast("timestamp")})
        self.store_versions(change_feed(before.unionByName(emitted.select(*before.columns)), start_version=1))
        self.rebuild_from_changes(first)

    def commit_changes(self, changes: DataFrame, version: int) -> bool:
        """Store ready-made change rows of one version (kept if already stored)."""
        stage = f"{self.changes_path}/_staging/v{int(version)}-{uuid.uuid4().hex}"
        changes.drop("_commit_version").write.parquet(stage)
        return fs.rename(self.spark, stage, self.version_path(version))

    def store_versions(self, changes: DataFrame) -> None:
        """Store the change rows of many versions, each whole and once.

        A version that is already stored is kept as it is.
        """
        stage = f"{self.changes_path}/_staging/{uuid.uuid4().hex}"
        (changes.repartitionByRange("_commit_version", "pickup_start_time")
         .write.partitionBy("_commit_version").parquet(stage))
        for name in fs.list_names(self.spark, stage):
            if name.startswith(VERSION_PREFIX):
                fs.rename(self.spark, f"{stage}/{name}", f"{self.changes_path}/{name}")

    def parts_of(self, df: DataFrame) -> list[str]:
        """The parts of gold that the rows of ``df`` belong to."""
        return [r[0] for r in df.select(part_of(self.snapshot().cut)).distinct().collect()]

    def record_changes(self, source: DataFrame, version: int, check: bool = True) -> list[str]:
        """Store the change rows of ``source`` as ``version``; return the parts it touches."""
        src = source.select(*GOLD_COLUMNS).persist()
        try:
            if check:
                check_unique_keys(src)
            parts = self.parts_of(src)
            self.commit_changes(change_rows(self.read(parts), src, version), version)
            return parts
        finally:
            src.unpersist()

    def _apply(self, version: int, parts: list[str], spread: int | None) -> None:
        """Write the version's inserts and post-images into the parts they touch."""
        post = (
            self.spark.read.schema(GOLD_CHANGES).parquet(self.version_path(version))
            .where(F.col("_change_type").isin(INSERT, UPDATE_POSTIMAGE)).select(*GOLD_COLUMNS)
        )
        self.replace(keyed_upsert(self.read(parts), post, check=False) if parts else None, parts, version, spread)

    def _write(self, rows: DataFrame, cut: int, spread: int | None = None, rows_per_file: int = 0) -> dict[str, tuple[str, int]]:
        """Write rows into a new folder; returns the parts it holds."""
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        tagged = rows.withColumn(PART, part_of(cut))
        tagged = tagged.repartition(spread) if spread else tagged.repartition(PART)
        tagged.write.option("maxRecordsPerFile", rows_per_file).partitionBy(PART).parquet(f"{self.path}/{folder}")
        files = Counter(f.split("/")[-2] for f in fs.matching(self.spark, f"{self.path}/{folder}/{PART}=*/*.parquet"))
        return {part.split("=")[1]: (folder, n) for part, n in sorted(files.items())}

    def replace(self, rows: DataFrame | None, parts: list[str], version: int, spread: int | None = None) -> None:
        """Put ``rows`` in the place of all rows of ``parts`` and show gold as after ``version``."""
        now = self.snapshot()
        kept = {p: x for p, x in now.parts.items() if p not in parts}
        new = Snapshot(version, now.cut, kept | (self._write(rows, now.cut, spread) if parts else {}))
        self._publish(self._compacted(new) if new.files > self.max_files else new)

    def _compacted(self, snapshot: Snapshot, rows_per_file: int = 0) -> Snapshot:
        """The same rows in new files, about half as many as allowed at most."""
        few = max(1, self.max_files // 2)
        cut = next(c for c in CUTS if c == 0 or (c <= snapshot.cut and len({p[:1 + c] for p in snapshot.parts}) <= few))
        rows = self.spark.read.schema(GOLD).parquet(*self._folders(snapshot))
        return Snapshot(snapshot.version, cut, self._write(rows, cut, None if cut or rows_per_file else few, rows_per_file))

    def rebuild_from_changes(self, since: int = 0) -> None:
        """Rewrite the parts that versions from ``since`` on changed.

        Their rows come from the newest image of each key in the whole feed.
        """
        parts = self.parts_of(self.read_changes(since))
        if parts:
            touched = part_of(self.snapshot().cut).isin(parts)
            self.replace(latest_images(self.read_changes(0).where(touched)), parts, self.versions()[-1])

    def compact(self, target_rows_per_file: int = 1_000_000) -> None:
        """Rewrite gold into few files of at most so many rows; readers switch once all are written."""
        snapshot = self.snapshot()
        if snapshot.parts:
            self._publish(self._compacted(snapshot, target_rows_per_file))
