"""Eleven hand-checked trips over three made-up zones, in two arrival batches."""

import json
import os

ZONES = [("1", "North", "Alpha", "core"), ("2", "North", "Beta", "core"), ("3", "South", None, "core")]

# id, batch, pickup, dropoff, PU, DO, passengers, distance, total
TRIPS = [
    ("t1", 0, "2016-01-01 00:00:00", "2016-01-01 00:02:30", 1, 2, 60, 1.5, 10.0),
    ("t2", 0, "2016-01-01 00:59:59", "2016-01-01 01:00:28", 1, 1, 40, 0.5, 5.0),
    ("t3", 0, "2016-01-01 01:00:00", "2016-01-01 00:59:30", 1, 2, None, 2.0, -4.0),
    ("t4", 0, "2015-12-31 23:59:59", "2016-01-01 00:10:00", 1, 2, 1, 1.0, 1.0),
    ("t5", 0, "2021-01-01 00:00:00", "2021-01-01 00:10:00", 1, 2, 1, 1.0, 1.0),
    ("t6", 0, "2016-01-01 00:10:00", "2016-01-01 00:20:00", 99, 2, 1, 1.0, 1.0),
    ("t7", 0, "2016-01-01 00:10:00", "2016-01-01 00:20:00", 1, None, 1, 1.0, 1.0),
    ("t8", 0, "garbage", "2016-01-01 00:10:00", 1, 2, 1, 1.0, 1.0),
    ("t9", 0, "2020-12-31 23:59:59", "garbage", 3, 1, 1, 1.0, 7.0),
    ("t10", 1, "2016-01-01 00:30:00", "2016-01-01 00:40:00", 1, 2, 1, 3.0, 12.5),
    ("t11", 1, "2020-12-31 23:10:00", "2020-12-31 23:15:00", 3, 1, 2, 1.0, 8.0),
]

SILVER_MINUTES = {"t1": 3.0, "t2": 0.0, "t3": -1.0, "t9": None, "t10": 10.0, "t11": 5.0}


def raw_row(t):
    _, _, pu, do, pul, dol, pax, dist, total = t
    return {"VendorID": None, "tpep_pickup_datetime": pu, "tpep_dropoff_datetime": do,
            "passenger_count": pax, "trip_distance": dist, "RatecodeID": None, "store_and_fwd_flag": None,
            "PULocationID": pul, "DOLocationID": dol, "payment_type": None, "fare_amount": None,
            "extra": None, "mta_tax": None, "tip_amount": None, "tolls_amount": None,
            "improvement_surcharge": None, "total_amount": total, "congestion_surcharge": None}


def zones_df(spark):
    from tripflow.sources.zones import type_zones
    return type_zones(spark.createDataFrame(ZONES, "LocationID string, Borough string, Zone string, "
                                                   "service_zone string"))


def bronze_df(spark, batch=None):
    from tripflow.operators.bronze import align_to_bronze
    from tripflow.schemas import RAW_TRIP
    from pyspark.sql import functions as F
    rows = [(t[0],) + tuple(raw_row(t).values()) for t in TRIPS
            if batch is None or t[1] == batch]
    schema = "tid string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP.fields)
    df = spark.createDataFrame(rows, schema)
    return align_to_bronze(df, id_col=F.col("tid"))


def write_drop_files(folder, base_mtime=1_600_000_000):
    os.makedirs(folder, exist_ok=True)
    for b in (0, 1):
        path = os.path.join(folder, f"drop-{b}.json")
        with open(path, "w") as fh:
            for t in TRIPS:
                if t[1] == b:
                    fh.write(json.dumps(raw_row(t)) + "\n")
        os.utime(path, (base_mtime + b, base_mtime + b))


# (borough, zone, hour start) -> (passengers, distance, minutes, amount)
AFTER_BATCH_0 = {
    ("North", "Alpha", "2016-01-01 00:00:00"): (100, 2.0, 3.0, 15.0),
    ("North", "Alpha", "2016-01-01 01:00:00"): (None, 2.0, -1.0, -4.0),
    ("South", None, "2020-12-31 23:00:00"): (1, 1.0, None, 7.0),
}
AFTER_BATCH_1 = {
    ("North", "Alpha", "2016-01-01 00:00:00"): (101, 5.0, 13.0, 27.5),
    ("North", "Alpha", "2016-01-01 01:00:00"): (None, 2.0, -1.0, -4.0),
    ("South", None, "2020-12-31 23:00:00"): (3, 2.0, 5.0, 15.0),
}


def as_map(rows):
    return {(r.pickup_borough, r.pickup_zone, r.pickup_start_time.strftime("%Y-%m-%d %H:%M:%S")):
            (r.total_passengers, r.total_distance, r.total_minutes, r.total_amount) for r in rows}
