"""Trip records <-> Avro topic messages, as Spark jobs.

Encoding and decoding run on Arrow batches inside tasks (``mapInArrow``), with
the vectorised codec of ``tripflow.functions.avro``: no row crosses into Python
alone, and each task handles its own partition, so the work spreads with the
data. The key of a message is a one-field record holding the pickup string,
the value a record of the 18 raw fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.avro import decode_record, encode_record, kinds_of
from tripflow.schemas import MESSAGE_KEY, RAW_TRIP
from tripflow.session import ship_package


class RoundTripError(AssertionError):
    """Decoded records differ from the rows that were encoded."""


def encode_messages(trips: DataFrame, key_schema: T.StructType = MESSAGE_KEY,
                    value_schema: T.StructType = RAW_TRIP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows -> ``key`` and ``value``: bare Avro records of the two schemas.

    ``keep`` names extra columns to carry before key and value.
    """
    ship_package(trips.sparkSession)
    key_names = key_schema.fieldNames()
    value_names = value_schema.fieldNames()
    key_kinds, value_kinds = kinds_of(key_schema), kinds_of(value_schema)
    keep = tuple(keep)
    keep_fields = [trips.schema[k] for k in keep]
    out_schema = T.StructType(keep_fields + [T.StructField("key", T.BinaryType(), True),
                                             T.StructField("value", T.BinaryType(), True)])

    def encode(batches):
        for b in batches:
            cols = {name: b.column(name) for name in b.schema.names}
            arrays = [cols[k] for k in keep]
            arrays.append(encode_record([cols[n] for n in key_names], key_kinds))
            arrays.append(encode_record([cols[n] for n in value_names], value_kinds))
            yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["key", "value"])

    needed = list(dict.fromkeys([*keep, *key_names, *value_names]))
    typed = trips.select(*[F.col(c) for c in keep],
                         *[F.col(f.name).cast(f.dataType) for f in value_schema.fields
                           if f.name not in keep],
                         *[F.col(f.name).cast(f.dataType) for f in key_schema.fields
                           if f.name not in keep and f.name not in value_names])
    return typed.select(*needed).mapInArrow(encode, out_schema)


def decode_messages(messages: DataFrame, column: str = "value", schema: T.StructType = RAW_TRIP,
                    keep: tuple[str, ...] = (), strict_end: bool = True) -> DataFrame:
    """Decode a binary column of bare Avro records into the fields of ``schema``.

    A null value gives nulls in every field. A malformed value, or one with
    bytes left over, fails the job: nothing is skipped silently.
    """
    ship_package(messages.sparkSession)
    kinds = kinds_of(schema)
    keep = tuple(keep)
    keep_fields = [messages.schema[k] for k in keep]
    out_schema = T.StructType(keep_fields + list(schema.fields))
    names = list(keep) + schema.fieldNames()

    def decode(batches):
        for b in batches:
            decoded = decode_record(b.column(column), kinds, strict_end=strict_end)
            arrays = [b.column(k) for k in keep] + decoded
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return messages.select(*keep, column).mapInArrow(decode, out_schema)


def decode_trip_values(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_messages(messages, "value", RAW_TRIP, keep)


def decode_trip_keys(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Pickup string of each message key, as ``key_pickup``."""
    decoded = decode_messages(messages.where(F.col("key").isNotNull()), "key", MESSAGE_KEY, keep)
    return decoded.withColumnRenamed("tpep_pickup_datetime", "key_pickup")


def _same(a: pa.Array, b: pa.Array) -> bool:
    """Equal in every row: null as null, doubles bit for bit."""
    b = b.cast(a.type)
    if pa.types.is_floating(a.type):
        bits = [np.asarray(x.fill_null(0.0)).view(np.int64) for x in (a, b)]
        return a.is_null().equals(b.is_null()) and np.array_equal(*bits)
    return a.equals(b)


def round_trip(trips: DataFrame, encode: Callable = encode_record) -> DataFrame:
    """Encode trips as message values and decode them back.

    Each batch is compared with its own input, field by field, in the task that
    decodes it; reading the result fails with ``RoundTripError`` on any loss.
    """
    ship_package(trips.sparkSession)
    names, kinds = RAW_TRIP.fieldNames(), kinds_of(RAW_TRIP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            back = decode_record(encode(list(batch.columns), kinds), kinds)
            lost = [n for n, a, b in zip(names, batch.columns, back) if not _same(a, b)]
            if lost:
                raise RoundTripError(f"decoded trips differ from the encoded rows in {', '.join(lost)}")
            yield pa.RecordBatch.from_arrays([b.cast(a.type) for a, b in zip(batch.columns, back)], names=names)

    return trips.select(*[F.col(f.name).cast(f.dataType) for f in RAW_TRIP.fields]).mapInArrow(run, RAW_TRIP)


def check_round_trip(trips: DataFrame) -> DataFrame:
    """Decode all encoded trips once, raising an error on any loss; returns them."""
    decoded = round_trip(trips)
    decoded.write.format("noop").mode("overwrite").save()
    return decoded
