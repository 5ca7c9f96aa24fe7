"""The CSV trip history.

History files are monthly gzip CSVs named ``yellow_YYYY-MM_...``. A job picks
files by the year in their name and binds the fixed 18-column trip schema by
position, skipping each header line. The same selection is offered for history
already landed as a table with its ``source_file`` and ``line_no``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import RAW_TRIP, RAW_TRIP_COLUMNS

# Years of history staged into the feeds by default.
DEFAULT_YEARS = (2016, 2017, 2018, 2019)

FILE_YEAR_PATTERN = r"yellow_(\d{4})-\d{2}"


def read_csv_history(spark: SparkSession, paths: str | list[str], *, enforce_schema: bool = True,
                     mode: str = "PERMISSIVE") -> DataFrame:
    """Read gzip CSV history files, binding the 18 trip columns by position.

    ``paths`` may hold glob patterns, such as those of ``year_globs``. With
    ``enforce_schema`` (the default) a file with another column layout is read
    by position without complaint; pass False to check headers against the
    schema instead.
    """
    return (
        spark.read.schema(RAW_TRIP)
        .option("header", True)
        .option("enforceSchema", enforce_schema)
        .option("mode", mode)
        .csv(paths)
    )


def year_globs(folder: str, years: Iterable[int] = DEFAULT_YEARS) -> str:
    """One glob for the monthly files of the given years under ``folder``.

    Years are alternatives of one pattern, so a year without files does not
    fail the read while the others have some.
    """
    alternatives = ",".join(f"{y:04d}" for y in sorted(set(years)))
    return f"{folder.rstrip('/')}/yellow_{{{alternatives}}}-*.csv*"


def file_year(source_file) -> "F.Column":
    """Year encoded in a history file name, as an int (null if absent)."""
    return F.regexp_extract(source_file, FILE_YEAR_PATTERN, 1).try_cast("int")


def select_history_years(history: DataFrame, years: Iterable[int] = DEFAULT_YEARS,
                         file_col: str = "source_file") -> DataFrame:
    """Rows of landed history whose file year is among ``years``: 18 raw columns.

    The plain text condition adds nothing to the result; Spark hands it to the scan.
    """
    ys = sorted(set(int(y) for y in years))
    named = reduce(or_, [F.col(file_col).contains(f"yellow_{y:04d}-") for y in ys], F.lit(False))
    return history.where(named & file_year(F.col(file_col)).isin(ys)).select(*RAW_TRIP_COLUMNS)
