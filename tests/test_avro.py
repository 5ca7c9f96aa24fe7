import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripflow.functions.avro import AvroDecodeError, decode_record, encode_record
from tripflow.operators import messages
from tripflow.schemas import RAW_TRIP, RAW_TRIP_COLUMNS

KINDS = ["int", "string", "double"]

# Byte vectors of records of ["int","null"], ["string","null"], ["double","null"].
VECTORS = [
    ((1, "N", 2.5), "00 02 00 02 4e 00 00 00 00 00 00 00 04 40"),
    ((None, None, None), "02 02 02"),
    ((-1, "", 0.0), "00 01 00 00 00 00 00 00 00 00 00 00 00"),
    ((265, "é", -1.5), "00 92 04 00 04 c3 a9 00 00 00 00 00 00 00 f8 bf"),
]


def _cols(rows):
    return [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.string()),
            pa.array([r[2] for r in rows], pa.float64())]


def test_encode_vectors():
    enc = encode_record(_cols([v for v, _ in VECTORS]), KINDS).to_pylist()
    assert [b.hex(" ") for b in enc] == [h for _, h in VECTORS]


def test_decode_vectors():
    values = pa.array([bytes.fromhex(h) for _, h in VECTORS], pa.binary())
    cols = decode_record(values, KINDS)
    assert [tuple(c[i].as_py() for c in cols) for i in range(len(VECTORS))] == [v for v, _ in VECTORS]


def test_null_value_gives_all_null_fields():
    cols = decode_record(pa.array([None], pa.binary()), KINDS)
    assert [c[0].as_py() for c in cols] == [None, None, None]


def test_nan_stays_distinct_from_null():
    x = pa.array([float("nan"), None, -0.0, 1e308])
    back = decode_record(encode_record([x], ["double"]), ["double"])[0].to_pylist()
    assert math.isnan(back[0]) and back[1] is None and math.copysign(1, back[2]) == -1 and back[3] == 1e308


def test_int_extremes_and_long_strings():
    ints = pa.array([2**31 - 1, -(2**31), 0, 64, -65], pa.int32())
    s = pa.array(["x" * 70000, "", "ünï", None, "a b "])
    cols = decode_record(encode_record([ints, s], ["int", "string"]), ["int", "string"])
    assert cols[0].to_pylist() == ints.to_pylist()
    assert cols[1].to_pylist() == s.to_pylist()


@pytest.mark.parametrize("bad", [b"\x00\x02\x00", b"\x02\x02\x02\x00", b"\x04\x02\x02",
                                 b"\x00\x02\x00\x04\xff\xfe\x02", b""])
def test_malformed_values_fail(bad):
    with pytest.raises(AvroDecodeError):
        decode_record(pa.array([bad], pa.binary()), KINDS)


def test_spark_round_trip_of_odd_rows(spark):
    # Made-up trips with nulls, NaN, blanks and non-ASCII text.
    rows = [
        (1, "2016-01-01 00:00:00", "2016-01-01 00:10:00", 1, 1.5, 1, "N", 57, 112, 1,
         10.0, 0.5, 0.5, 1.25, 0.0, 0.3, 12.55, None),
        (None,) * 18,
        (2, " 2016-05-24 21:08:48 ", "é", 0, float("nan"), None, " N", 0, 999, 4,
         -3.5, None, 0.5, -0.0, None, 0.3, -2.7, 2.5),
    ]
    df = spark.createDataFrame(rows, RAW_TRIP)
    decoded = messages.check_round_trip(df)
    assert decoded.count() == 3
    enc = messages.encode_messages(df).collect()
    assert enc[1].value == b"\x02" * 18
    assert enc[0].key == b"\x00" + bytes([2 * 19]) + b"2016-01-01 00:00:00"


def test_decode_failure_fails_the_job(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\x02\x00"),)], "value binary")
    with pytest.raises(Exception):
        messages.decode_trip_values(df).collect()


def test_decoded_columns_in_schema_order(spark):
    df = spark.createDataFrame([(None,)], "value binary")
    out = messages.decode_trip_values(df)
    assert out.columns == RAW_TRIP_COLUMNS
    assert out.schema == RAW_TRIP
    assert out.where(F.col("VendorID").isNull()).count() == 1


def test_a_lossy_encoder_fails_the_round_trip(spark):
    from tripflow.functions.avro import encode_record

    row = tuple({"string": "x", "int": 1, "double": 2.5}[f.dataType.simpleString()] for f in RAW_TRIP.fields)
    trips = spark.createDataFrame([row], RAW_TRIP)

    def lossy(columns, kinds):
        return encode_record([c if c.type != "double" else pa.nulls(len(c), c.type) for c in columns], kinds)

    assert messages.round_trip(trips).collect() == trips.collect()
    with pytest.raises(Exception, match="differ from the encoded rows in trip_distance"):
        messages.round_trip(trips, encode=lossy).collect()
