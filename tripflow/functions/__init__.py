"""Column expressions shared by batch and streaming jobs."""

from tripflow.functions.times import (
    DEFAULT_HI,
    DEFAULT_LO,
    hour_bucket,
    in_pickup_range,
    parse_date,
    parse_timestamp,
    trip_minutes,
)

__all__ = [
    "DEFAULT_HI",
    "DEFAULT_LO",
    "hour_bucket",
    "in_pickup_range",
    "parse_date",
    "parse_timestamp",
]
