"""Keyed upsert of hourly totals into gold, and the change rows it makes.

Gold is keyed on color, hour start, hour end, borough and zone; null equals
null when matching, as in ``groupBy``. An upsert replaces matched rows by the
source values (totals are cumulative, never added to) and inserts the rest. It
never deletes. Each upsert is recorded as change rows: ``insert`` for a new
key, else an ``update_preimage`` of the old row and an ``update_postimage`` of
the new one, even when they are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import (
    GOLD_CHANGE_COLUMNS,
    GOLD_COLUMNS,
    GOLD_KEYS,
    INSERT,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
)


class DuplicateKeyError(ValueError):
    """The source of an upsert holds a key more than once."""


def null_safe_match(left: DataFrame, right: DataFrame, keys=GOLD_KEYS) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def check_unique_keys(source: DataFrame, keys=GOLD_KEYS) -> None:
    """Raise DuplicateKeyError if ``source`` holds any key twice."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"the upsert source holds a key more than once: {keys}")


def keyed_upsert(target: DataFrame, source: DataFrame, keys=GOLD_KEYS, check: bool = True) -> DataFrame:
    """Every source row as is, plus every target row whose key the source lacks.

    Columns bind by name, so the column order of ``source`` does not matter.
    """
    if check:
        check_unique_keys(source, keys)
    src = source.select(*GOLD_COLUMNS)
    tgt = target.select(*GOLD_COLUMNS)
    src_keys = src.select(*keys)
    kept = tgt.join(src_keys, null_safe_match(tgt, src_keys, keys), "left_anti")
    return kept.unionByName(src)


def _image(side: str, kind: str) -> Column:
    """One row image of the joined source (``s``) or target (``t``) side."""
    return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in GOLD_COLUMNS],
                    F.lit(kind).alias("_change_type"))


def change_rows(target: DataFrame, source: DataFrame, version: int,
                commit_timestamp: Column | None = None, keys=GOLD_KEYS) -> DataFrame:
    """Change rows that upserting ``source`` into ``target`` makes, as version ``version``.

    Target rows whose key the source lacks produce nothing.
    """
    ts = commit_timestamp if commit_timestamp is not None else F.current_timestamp()
    src = source.select(*GOLD_COLUMNS).alias("s")
    tgt = target.select(*GOLD_COLUMNS, F.lit(True).alias("_found")).alias("t")
    joined = src.join(tgt, reduce(lambda a, b: a & b,
                                  [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]), "left")
    images = F.when(F.col("t._found").isNull(), F.array(_image("s", INSERT))).otherwise(
        F.array(_image("t", UPDATE_PREIMAGE), _image("s", UPDATE_POSTIMAGE)))
    return (
        joined.select(F.inline(images))
        .withColumn("_commit_version", F.lit(int(version)).cast("long"))
        .withColumn("_commit_timestamp", ts)
        .select(*GOLD_CHANGE_COLUMNS)
    )


def latest_images(changes: DataFrame, keys=GOLD_KEYS) -> DataFrame:
    """Gold rebuilt from change rows: per key, the newest insert or post-image.

    Pre-images are ignored. Keys compare null-safe, as ``groupBy`` does. The
    newest image is picked with ``max_by`` in a grouped aggregate, so Spark
    combines partial results per task before the shuffle.
    """
    images = changes.where(F.col("_change_type").isin(INSERT, UPDATE_POSTIMAGE))
    measures = [c for c in GOLD_COLUMNS if c not in keys]
    picked = images.groupBy(*keys).agg(
        F.max_by(F.struct(*measures), F.col("_commit_version")).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{m}").alias(m) for m in measures]).select(*GOLD_COLUMNS)
