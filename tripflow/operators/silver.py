"""Bronze -> silver: type the times, attach both zones, keep the pickup range.

The zone lookup is small and of fixed size, so it is broadcast to the trip
scan when its row count is under ``broadcast_limit``: the two zone joins then
cost no shuffle however many trips there are, and a hot pickup zone does not
skew anything. Above the limit the joins fall back to shuffled joins, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import (
    DEFAULT_HI,
    DEFAULT_LO,
    in_pickup_range,
    parse_timestamp,
    trip_minutes,
)
from tripflow.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# Largest zone table broadcast to the trip scan, in rows.
DEFAULT_BROADCAST_LIMIT = 1_000_000

ROLES = ("pickup", "dropoff")

REJECT_PICKUP_ZONE = "pickup_zone_unknown"
REJECT_DROPOFF_ZONE = "dropoff_zone_unknown"
REJECT_PICKUP_TIME = "pickup_time_invalid"
REJECT_PICKUP_RANGE = "pickup_out_of_range"


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """Zones projected as ``<role>_zone_id``, ``<role>_borough``, ``<role>_zone``."""
    return zones.select(
        F.col("LocationID").alias(f"{role}_zone_id"),
        F.col("Borough").alias(f"{role}_borough"),
        F.col("Zone").alias(f"{role}_zone"),
    )


def zone_roles(zones: DataFrame) -> DataFrame:
    """Every zone row twice, as role 'pickup' and role 'dropoff'."""
    parts = [
        zones.select(F.lit(r).alias("role"), F.col("LocationID").alias("zone_id"),
                     F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
        for r in ROLES
    ]
    return parts[0].unionByName(parts[1])


def small_enough_to_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Row count of a static table is at most ``limit`` (one cheap count)."""
    return df.limit(limit + 1).count() <= limit


def attach_zone(trips: DataFrame, zones: DataFrame, role: str, location_col: str,
                broadcast: bool | None = None) -> DataFrame:
    """Inner-join trips to every zone row whose LocationID equals ``location_col``.

    A null or unknown id drops the trip; an id present k times yields k rows.
    """
    side = zone_role(zones, role)
    if broadcast is None:
        broadcast = small_enough_to_broadcast(zones)
    if broadcast:
        side = F.broadcast(side)
    return trips.join(side, trips[location_col] == side[f"{role}_zone_id"], "inner")


def with_trip_times(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({
        "pickup_time": parse_timestamp("pep_pickup_datetime"),
        "dropoff_time": parse_timestamp("pep_dropoff_datetime"),
    })


def to_silver(bronze: DataFrame, zones: DataFrame, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI,
              keep: tuple[str, ...] = (), broadcast: bool | None = None) -> DataFrame:
    """Silver rows of bronze rows: typed, enriched and inside the pickup range.

    ``keep`` names extra bronze columns to carry after the 16 silver columns.
    """
    if broadcast is None:
        broadcast = small_enough_to_broadcast(zones)
    timed = with_trip_times(bronze).where(in_pickup_range("pickup_time", lo, hi))
    joined = attach_zone(timed, zones, "pickup", "PULocationID", broadcast)
    joined = attach_zone(joined, zones, "dropoff", "DOLocationID", broadcast)
    derived = {
        "pickup_date": F.to_date("pickup_time"),
        "trip_minutes": trip_minutes("pickup_time", "dropoff_time"),
    }
    return joined.withColumns(derived).select(*SILVER_COLUMNS, *keep)


def distinct_trips(bronze: DataFrame, zones: DataFrame, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI,
                   broadcast: bool | None = None) -> DataFrame:
    """Trips of the pickup range with known zones, each once for every name of its pickup zone.

    Rows that are equal in every column but ``id`` are one trip, however often
    and by whichever feed it was delivered. Returns the bronze columns without
    ``id``, the times, minutes and the pickup zone. What silver would drop goes
    before the shuffle that finds the repeats.
    """
    if broadcast is None:
        broadcast = small_enough_to_broadcast(zones)
    known = zones.select(F.col("LocationID").alias("DOLocationID")).distinct()
    wanted = bronze.where(in_pickup_range(parse_timestamp("pep_pickup_datetime"), lo, hi)).join(
        F.broadcast(known) if broadcast else known, "DOLocationID", "left_semi")
    once = with_trip_times(wanted.drop("id").distinct())
    names = zones.select("LocationID", "Borough", "Zone").distinct()
    return attach_zone(once, names, "pickup", "PULocationID", broadcast).withColumn(
        "trip_minutes", trip_minutes("pickup_time", "dropoff_time"))


def silver_rejects(bronze: DataFrame, zones: DataFrame, lo: str = DEFAULT_LO,
                   hi: str = DEFAULT_HI, broadcast: bool | None = None) -> DataFrame:
    """Bronze rows that give no silver row, with the first reason that removes them.

    Reasons, in order: pickup zone unknown, dropoff zone unknown, pickup time
    unparsable, pickup outside the range. A known zone is an id held by at
    least one zone row; the distinct ids are joined, so no row is multiplied.
    """
    ids = zones.where(F.col("LocationID").isNotNull()).select("LocationID").distinct()
    if broadcast is None:
        broadcast = small_enough_to_broadcast(zones)
    pu = ids.select(F.col("LocationID").alias("_pu"))
    do = ids.select(F.col("LocationID").alias("_do"))
    if broadcast:
        pu, do = F.broadcast(pu), F.broadcast(do)
    flagged = (
        with_trip_times(bronze)
        .join(pu, F.col("PULocationID") == F.col("_pu"), "left")
        .join(do, F.col("DOLocationID") == F.col("_do"), "left")
    )
    reason = (
        F.when(F.col("_pu").isNull(), F.lit(REJECT_PICKUP_ZONE))
        .when(F.col("_do").isNull(), F.lit(REJECT_DROPOFF_ZONE))
        .when(F.col("pickup_time").isNull(), F.lit(REJECT_PICKUP_TIME))
        .when(~in_pickup_range("pickup_time", lo, hi), F.lit(REJECT_PICKUP_RANGE))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*BRONZE_COLUMNS, "reason")
    )
