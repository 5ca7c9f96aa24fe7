"""Bare Avro binary for flat trip records, vectorised over Arrow batches.

Trip messages carry bare Avro records with no header or schema id. Every field
is the union ``[T, "null"]`` with the value branch first, so a field is the
single byte ``02`` when null, else the byte ``00`` followed by the value:

* int    -- zig-zag varint
* string -- zig-zag varint byte length, then the UTF-8 bytes
* double -- 8 bytes, IEEE 754 little-endian

Only these three shapes occur in trip records. The functions here work on whole
Arrow arrays with numpy, so a Spark task encodes or decodes a batch of thousands
of records at once; the Spark side is in ``tripflow.operators.messages``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

INT = "int"
STRING = "string"
DOUBLE = "double"

NULL_BRANCH = 2   # zig-zag of union index 1 ("null")
VALUE_BRANCH = 0  # zig-zag of union index 0 (the value type)
MAX_VARINT_BYTES = 5


class AvroDecodeError(ValueError):
    """A value is not a well-formed record of the expected schema."""


def kind_of(data_type: T.DataType) -> str:
    """Avro field shape for a Spark type."""
    if isinstance(data_type, T.IntegerType):
        return INT
    if isinstance(data_type, T.StringType):
        return STRING
    if isinstance(data_type, T.DoubleType):
        return DOUBLE
    raise TypeError(f"unsupported Avro field type: {data_type.simpleString()}")


def kinds_of(schema: T.StructType) -> list[str]:
    return [kind_of(f.dataType) for f in schema.fields]


# ---------------------------------------------------------------- encoding


def _varint_len(z: np.ndarray) -> np.ndarray:
    n = np.ones(len(z), dtype=np.int64)
    for k in range(1, MAX_VARINT_BYTES):
        n += z >= (1 << (7 * k))
    return n


def _write_varint(out: np.ndarray, pos: np.ndarray, z: np.ndarray, nbytes: np.ndarray) -> None:
    for k in range(MAX_VARINT_BYTES):
        sel = nbytes > k
        if not sel.any():
            break
        byte = (z[sel] >> (7 * k)) & 0x7F
        more = nbytes[sel] > k + 1
        out[pos[sel] + k] = (byte | (more.astype(np.int64) << 7)).astype(np.uint8)


class _Field:
    """One column prepared for writing: per-row encoded length and a writer."""

    def __init__(self, arr: pa.Array, kind: str):
        self.kind = kind
        n = len(arr)
        self.valid = np.ones(n, dtype=bool) if arr.null_count == 0 else np.asarray(
            arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        if kind == INT:
            v = np.asarray(arr.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            self.z = ((v << 1) ^ (v >> 63)) & 0xFFFFFFFF
            self.vlen = _varint_len(self.z)
            self.length = np.where(self.valid, 1 + self.vlen, 1)
        elif kind == DOUBLE:
            self.v = np.asarray(arr.fill_null(0.0).to_numpy(zero_copy_only=False), dtype="<f8")
            self.length = np.where(self.valid, 9, 1)
        elif kind == STRING:
            a = arr.cast(pa.large_string()) if not pa.types.is_large_string(arr.type) else arr
            a = a.fill_null("")
            offs = np.frombuffer(a.buffers()[1], dtype=np.int64)[a.offset:a.offset + n + 1]
            buf = a.buffers()[2]
            self.data = np.frombuffer(buf, dtype=np.uint8) if buf is not None else np.zeros(0, np.uint8)
            self.src = offs[:-1]
            self.slen = np.where(self.valid, offs[1:] - offs[:-1], 0)
            self.z = self.slen * 2
            self.vlen = _varint_len(self.z)
            self.length = np.where(self.valid, 1 + self.vlen + self.slen, 1)
        else:
            raise TypeError(kind)

    def write(self, out: np.ndarray, pos: np.ndarray) -> None:
        valid = self.valid
        out[pos] = np.where(valid, VALUE_BRANCH, NULL_BRANCH).astype(np.uint8)
        if not valid.any():
            return
        p = pos[valid] + 1
        if self.kind == INT:
            _write_varint(out, p, self.z[valid], self.vlen[valid])
        elif self.kind == DOUBLE:
            raw = self.v[valid].view(np.uint8).reshape(-1, 8)
            out[p[:, None] + np.arange(8)] = raw
        else:
            _write_varint(out, p, self.z[valid], self.vlen[valid])
            lens = self.slen[valid]
            total = int(lens.sum())
            if total:
                dst0 = p + self.vlen[valid]
                src0 = self.src[valid]
                starts = np.repeat(np.cumsum(lens) - lens, lens)
                within = np.arange(total, dtype=np.int64) - starts
                out[np.repeat(dst0, lens) + within] = self.data[np.repeat(src0, lens) + within]


def encode_record(columns: list[pa.Array], kinds: list[str]) -> pa.Array:
    """Encode rows of the given columns as bare Avro records (binary array)."""
    n = len(columns[0]) if columns else 0
    fields = [_Field(c, k) for c, k in zip(columns, kinds)]
    row_len = np.zeros(n, dtype=np.int64)
    for f in fields:
        row_len += f.length
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(row_len, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    pos = offsets[:-1].copy()
    for f in fields:
        f.write(out, pos)
        pos += f.length
    return pa.Array.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out)]
    ).cast(pa.binary())


# ---------------------------------------------------------------- decoding


class _Reader:
    def __init__(self, values: pa.Array):
        v = values.cast(pa.large_binary()) if not pa.types.is_large_binary(values.type) else values
        n = len(v)
        offs = np.frombuffer(v.buffers()[1], dtype=np.int64)[v.offset:v.offset + n + 1]
        buf = v.buffers()[2]
        self.data = np.frombuffer(buf, dtype=np.uint8) if buf is not None else np.zeros(0, np.uint8)
        self.present = np.ones(n, dtype=bool) if v.null_count == 0 else np.asarray(
            v.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        self.pos = offs[:-1].copy()
        self.end = offs[1:].copy()

    def _need(self, sel: np.ndarray, nbytes) -> None:
        if (self.pos[sel] + nbytes > self.end[sel]).any():
            raise AvroDecodeError("record ends before its last field")

    def byte_at(self, sel: np.ndarray, k: int = 0) -> np.ndarray:
        self._need(sel, k + 1)
        return self.data[self.pos[sel] + k].astype(np.int64)

    def varint(self, sel: np.ndarray) -> np.ndarray:
        idx = np.flatnonzero(sel)
        z = np.zeros(len(idx), dtype=np.int64)
        used = np.zeros(len(idx), dtype=np.int64)
        active = np.ones(len(idx), dtype=bool)
        for k in range(10):
            if not active.any():
                break
            rows = idx[active]
            at = self.pos[rows] + k
            if (at >= self.end[rows]).any():
                raise AvroDecodeError("varint runs past the end of the record")
            b = self.data[at].astype(np.int64)
            z[active] |= (b & 0x7F) << (7 * k)
            used[active] = k + 1
            active[active] = (b & 0x80) != 0
        if active.any():
            raise AvroDecodeError("varint longer than 10 bytes")
        self.pos[idx] += used
        return (z >> 1) ^ -(z & 1)


def decode_record(values: pa.Array, kinds: list[str], strict_end: bool = True) -> list[pa.Array]:
    """Decode a binary array of bare Avro records into one Arrow array per field.

    A null value gives nulls in every field. Raises AvroDecodeError when a value
    is malformed, or, with ``strict_end``, has bytes left after the last field.
    """
    r = _Reader(values)
    n = len(values)
    out: list[pa.Array] = []
    for kind in kinds:
        live = r.present
        tag = np.full(n, NULL_BRANCH, dtype=np.int64)
        tag[live] = r.byte_at(live)
        if ((tag != VALUE_BRANCH) & (tag != NULL_BRANCH)).any():
            raise AvroDecodeError("union branch is neither the value nor null")
        r.pos[live] += 1
        has = live & (tag == VALUE_BRANCH)
        mask = ~has if not has.all() else None
        if kind == INT:
            vals = np.zeros(n, dtype=np.int64)
            vals[has] = r.varint(has)
            if ((vals < -(1 << 31)) | (vals >= (1 << 31))).any():
                raise AvroDecodeError("int out of range")
            out.append(pa.array(vals.astype(np.int32), type=pa.int32(), mask=mask))
        elif kind == DOUBLE:
            r._need(has, 8)
            vals = np.zeros(n, dtype="<f8")
            if has.any():
                p = r.pos[has]
                vals[has] = r.data[p[:, None] + np.arange(8)].copy().view("<f8").ravel()
                r.pos[has] += 8
            out.append(pa.array(vals, type=pa.float64(), mask=mask, from_pandas=False))
        elif kind == STRING:
            lens = np.zeros(n, dtype=np.int64)
            lens[has] = r.varint(has)
            if (lens < 0).any():
                raise AvroDecodeError("negative string length")
            r._need(has, lens[has])
            offsets = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(lens, out=offsets[1:])
            total = int(offsets[-1])
            buf = np.zeros(total, dtype=np.uint8)
            if total:
                starts = np.repeat(offsets[:-1], lens)
                within = np.arange(total, dtype=np.int64) - starts
                buf[:] = r.data[np.repeat(r.pos, lens) + within]
            r.pos += lens
            validity = None if mask is None else pa.array(has).buffers()[1]
            arr = pa.Array.from_buffers(
                pa.large_string(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(buf)],
                null_count=int(n - has.sum()))
            try:
                arr.validate(full=True)
            except pa.ArrowInvalid as e:
                raise AvroDecodeError(f"string is not valid UTF-8: {e}") from e
            out.append(arr.cast(pa.string()))
        else:
            raise TypeError(kind)
    if strict_end and (r.pos[r.present] != r.end[r.present]).any():
        raise AvroDecodeError("bytes left over after the last field")
    return out


def undecodable(values: pa.Array, kinds: list[str]) -> np.ndarray:
    """Which values are not a bare Avro record of ``kinds``; null is none of them.

    A batch is halved until the malformed values stand alone, so good ones cost
    no more than a plain decoding.
    """
    bad = np.zeros(len(values), bool)
    todo = [(0, len(values))]
    while todo:
        a, b = todo.pop()
        try:
            decode_record(values.slice(a, b - a), kinds)
        except AvroDecodeError:
            if b - a == 1:
                bad[a] = True
            else:
                todo += [(a, (a + b) // 2), ((a + b) // 2, b)]
    return bad
