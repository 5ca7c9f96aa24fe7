"""Bounded samples of labelled documents, and the folds that are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def unlabelled_sample(docs: DataFrame, folds: int, fold: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """At most ``size`` texts outside the held-out fold, whatever their labels, chosen by a hash of the id."""
    chosen = (docs.where(F.col(id_col).isNotNull() & ~held_out(F.col(id_col), folds, fold)).select(F.col(id_col).alias("sample_id"))
              .distinct().orderBy(F.xxhash64("sample_id", F.lit("unlabelled")), "sample_id").limit(size))
    rows = (docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("sample_text"))
            .join(F.broadcast(chosen), "sample_id").where("sample_text IS NOT NULL").dropDuplicates(["sample_id"]).collect())
    return [r.sample_text for r in sorted(rows, key=lambda r: r.sample_id)]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list[str]]:
    """Texts labelled 0 and 1 outside the held-out fold, at most ``per_class`` of each.

    The choice goes by a hash of the id, so it is the same in every run. An id
    with several labels counts as 1 if any of them is.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col), folds, fold))
             .groupBy(F.col(id_col).alias("sample_id")).agg(F.max(label).alias("sample_label")))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("sample_label") == value).orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("sample_text"))
            .join(F.broadcast(chosen), "sample_id").where("sample_text IS NOT NULL").dropDuplicates(["sample_id"])
            .select("sample_id", "sample_text", "sample_label").collect())
    rows.sort(key=lambda r: r.sample_id)
    return [r.sample_text for r in rows if not r.sample_label], [r.sample_text for r in rows if r.sample_label]
