"""Reports and downstream tables over the trip chain.

Jobs take a session and the folder of input tables, as in ``plans.jobs``. The
``*_SQL`` statements (DuckDB) state a job's result, or for the two that read
both feeds, what it is over the dropped files alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.catalog import DEFAULT_DATABASE, TABLES, create_trip_tables, describe_tables
from tripflow.functions.times import DEFAULT_HI, DEFAULT_LO
from tripflow.operators import estimates, replay
from tripflow.operators.gold import hourly_zone_totals, route_totals
from tripflow.operators.silver import distinct_trips
from tripflow.plans import jobs
from tripflow.session import new_work_dir
from tripflow.sinks.borough_days import BoroughDays

_SILVER_SQL = f"""
WITH z AS (SELECT TRY_CAST(trim(LocationID) AS INTEGER) AS id, Borough, Zone FROM zone_lookup),
t AS (SELECT *, TRY_CAST(trim(tpep_pickup_datetime) AS TIMESTAMP) AS pt,
             TRY_CAST(trim(tpep_dropoff_datetime) AS TIMESTAMP) AS dt FROM trip_drops),
ranged AS (SELECT *, round((floor(epoch(dt)) - floor(epoch(pt))) / 60.0) + 0.0 AS trip_minutes
           FROM t WHERE pt > TIMESTAMP '{DEFAULT_LO}' AND pt < TIMESTAMP '{DEFAULT_HI}')
"""

ROUTE_TOTALS_OF_DROPS_SQL = _SILVER_SQL + """
SELECT 'yellow' AS color, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, count(*) AS trips,
       sum(total_amount) AS total_amount, sum(tip_amount) AS total_tips, avg(trip_minutes) AS average_minutes
FROM ranged JOIN z p ON PULocationID = p.id JOIN z d ON DOLocationID = d.id
GROUP BY ALL
"""


def route_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of both feeds per pair of pickup and dropoff zone."""
    return route_totals(jobs.fan_in_silver(spark, tables_dir))


EACH_TRIP_ONCE_OF_DROPS_SQL = _SILVER_SQL + """,
trips AS (SELECT DISTINCT * EXCLUDE (file_name, file_time) FROM ranged WHERE DOLocationID IN (SELECT id FROM z)),
named AS (SELECT DISTINCT trips.*, Borough, Zone FROM trips JOIN z ON PULocationID = id)
SELECT 'yellow' AS color, date_trunc('hour', pt) AS pickup_start_time,
       date_trunc('hour', pt) + INTERVAL 1 HOUR AS pickup_end_time, Borough AS pickup_borough, Zone AS pickup_zone,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers, sum(trip_distance) AS total_distance,
       sum(trip_minutes) AS total_minutes, sum(total_amount) AS total_amount
FROM named GROUP BY ALL
"""


def gold_each_trip_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly zone totals of both feeds with each trip counted once, however often it was delivered."""
    return hourly_zone_totals(distinct_trips(jobs.fan_in_bronze(spark, tables_dir), jobs.zones(spark, tables_dir)))


# Every file with its watermark for a delay, and the silver rows of each group.
_STATE_SQL = jobs.DROPS_SILVER_CTE + """,
latest AS (SELECT f.batch_id, max(s.pickup_time) AS latest FROM files f LEFT JOIN s USING (batch_id) GROUP BY ALL),
seen AS (SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
         FROM latest),
touched AS (SELECT batch_id, color, pickup_borough, pickup_zone, hs, count(*) AS n FROM s GROUP BY ALL)
"""

GOLD_STATE_SIZE_SQL = _STATE_SQL + """
SELECT CAST(b.batch_id AS BIGINT) AS batch_id,
       (SELECT count(*) FROM touched t WHERE t.batch_id = b.batch_id) AS touched_groups,
       (SELECT count(DISTINCT (color, pickup_borough, pickup_zone, hs)) FROM touched t WHERE t.batch_id <= b.batch_id) AS held_groups,
       (SELECT count(DISTINCT (color, pickup_borough, pickup_zone, hs)) FROM touched t JOIN seen m ON m.batch_id = t.batch_id
        WHERE t.batch_id <= b.batch_id AND (m.seen IS NULL OR hs + INTERVAL 1 HOUR > m.seen - INTERVAL 1 DAY)
          AND (b.seen IS NULL OR hs + INTERVAL 1 HOUR > b.seen - INTERVAL 1 DAY)) AS held_groups_watermark
FROM seen b
"""


def gold_state_size_job(spark: SparkSession, tables_dir: str, delay: str = replay.DEFAULT_DELAY) -> DataFrame:
    """Zone-hours that the gold stream holds in state after each dropped file."""
    drops = jobs.drops(spark, tables_dir)
    return replay.state_sizes(replay.silver_by_batch(drops, jobs.zones(spark, tables_dir)), replay.number_files(drops), delay)


WATERMARK_LOSS_SQL = _STATE_SQL + """,
judged AS (SELECT d.hours AS delay_hours, t.*, seen IS NULL OR hs + INTERVAL 1 HOUR > seen - to_hours(d.hours) AS counted
           FROM touched t JOIN seen USING (batch_id), (VALUES (1), (24), (168), (720)) d(hours)),
per_group AS (SELECT delay_hours, color, pickup_borough, pickup_zone, hs,
                     coalesce(sum(n) FILTER (WHERE counted), 0) AS kept, coalesce(sum(n) FILTER (WHERE NOT counted), 0) AS lost
              FROM judged GROUP BY ALL)
SELECT delay_hours, CAST(sum(kept) AS BIGINT) AS counted_rows, CAST(sum(lost) AS BIGINT) AS dropped_rows,
       count(*) FILTER (WHERE kept > 0 AND lost > 0) AS short_groups,
       count(*) FILTER (WHERE kept = 0 AND lost > 0) AS missing_groups
FROM per_group GROUP BY delay_hours
"""


def watermark_loss_report_job(spark: SparkSession, tables_dir: str,
                              delays: tuple[int, ...] = replay.DEFAULT_LOSS_DELAYS) -> DataFrame:
    """How many late trips gold would lose under each watermark delay, in hours."""
    return replay.watermark_loss(replay.silver_by_batch(jobs.drops(spark, tables_dir), jobs.zones(spark, tables_dir)), delays)


BOROUGH_DAYS_SQL = f"""
SELECT color, pickup_borough, CAST(pickup_start_time AS DATE) AS pickup_date, count(*) AS zone_hours,
       CAST(sum(total_passengers) AS BIGINT) AS total_passengers, sum(total_distance) AS total_distance,
       sum(total_minutes) AS total_minutes, sum(total_amount) AS total_amount
FROM ({jobs.DROPS_GOLD_SQL}) GROUP BY ALL
"""


def borough_days_from_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per borough, brought up to date twice while gold's change feed grows."""
    gold = jobs.stored_changes(spark, tables_dir)
    days = BoroughDays(spark, f"{new_work_dir(spark, 'borough-days')}/days")
    versions = gold.versions()
    if versions:
        days.catch_up(gold, until=versions[len(versions) // 2])
    days.catch_up(gold)
    return days.read()


def fare_estimates_job(spark: SparkSession, tables_dir: str, cut_off: str = estimates.DEFAULT_CUT_OFF) -> DataFrame:
    """What rides of the later history were expected to cost, beside what was paid."""
    return estimates.fare_estimates(jobs.history_silver(spark, tables_dir), cut_off)


def zone_demand_forecast_job(spark: SparkSession, tables_dir: str, first_day: dt.date = estimates.DEFAULT_FIRST_DAY,
                             days: int = estimates.DEFAULT_DAYS) -> DataFrame:
    """Passengers expected per zone and day of the coming month, beside those that came."""
    return estimates.demand_forecast(jobs.history_gold_batch_job(spark, tables_dir), first_day, days)


def create_trip_tables_job(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The trip tables created for a full reload, as the catalog describes them."""
    root = new_work_dir(spark, "catalog")
    create_trip_tables(spark, jobs.table(spark, tables_dir, "zone_lookup"), {name: f"{root}/{name}" for name in TABLES}, database)
    return describe_tables(spark, database)
