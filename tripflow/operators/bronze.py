"""Raw trip records -> bronze layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import BRONZE

DEFAULT_COLOR = "yellow"

# Bronze columns that only some feeds supply; others leave them empty.
_OPTIONAL = {"ehail_fee", "trip_type"}


def random_id() -> Column:
    """A random version-4 UUID string, fresh for every row and every run."""
    return F.expr("uuid()")


def assign_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Prefix ``df`` with a random UUID column: ids carry no meaning for replays."""
    return df.select(random_id().alias(name), *[F.col(c) for c in df.columns if c != name])


def align_to_bronze(raw: DataFrame, color: str = DEFAULT_COLOR, id_col: Column | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape raw trip rows into the 22 bronze columns, in bronze order.

    ``id`` is a random UUID unless ``id_col`` is given and ``color`` tags the
    feed. The two time strings are renamed to ``pep_*`` from the feed's own
    ``tpep_*`` or ``lpep_*``; other fields keep their names and values.
    ``ehail_fee`` and ``trip_type`` are null where the feed lacks them. Columns
    bind by name. ``keep`` names extra columns to carry after the 22.
    """
    times = "lpep" if "lpep_pickup_datetime" in raw.columns else "tpep"
    cols = []
    for f in BRONZE.fields:
        if f.name == "id":
            cols.append((id_col if id_col is not None else random_id()).alias("id"))
        elif f.name == "color":
            cols.append(F.lit(color).cast("string").alias("color"))
        elif f.name in _OPTIONAL - set(raw.columns):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            source = times + f.name.removeprefix("pep") if f.name.startswith("pep_") else f.name
            cols.append(F.col(source).cast(f.dataType).alias(f.name))
    return raw.select(*cols, *[F.col(k) for k in keep])
