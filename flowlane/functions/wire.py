"""Binary flow records: encode with Spark expressions, decode in Arrow batches.

A record is a bare datum of the flat flow record, no header or schema id:
fields follow one another in wire order. A long is the zigzag varint of its
value, ``(n << 1) xor (n >> 63)`` written in 7-bit groups, low group first,
with the high bit set on every byte but the last. A string is the varint of
its UTF-8 byte length followed by the bytes.

Encoding is a pure Column expression, so it stays inside whole-stage codegen.
Decoding cannot be: where a field starts depends on every field before it.
It runs as an Arrow-batched UDF that walks all rows of a batch field by field
with NumPy, one cursor per row, so the Python cost is per field and batch,
never per row.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlane.schema import FLOW_FIELDS, STRING_COLUMNS

MAX_VARINT_BYTES = 10

# The decoder runs in Python workers, which may not have this package
# installed: ship this module's code by value with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- encoding


def _zigzag(n: Column) -> Column:
    # Shifts wrap instead of overflowing, so this is exact over the whole
    # 64-bit range even with ANSI arithmetic on.
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _varint_hex(z: Column, max_bytes: int = MAX_VARINT_BYTES) -> Column:
    """Hex text of the varint of ``z``, read as an unsigned 64-bit value."""
    pieces = []
    for k in range(max_bytes):
        group = F.shiftrightunsigned(z, 7 * k)
        # Spark masks shift counts to 0..63, so the tenth byte never continues.
        if k + 1 < max_bytes:
            more = F.shiftrightunsigned(z, 7 * (k + 1)) != 0
            byte = (group.bitwiseAND(F.lit(0x7F))).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        else:
            byte = group.bitwiseAND(F.lit(0x7F))
        hex2 = F.lpad(F.hex(byte), 2, "0")
        pieces.append(hex2 if k == 0 else F.when(group != 0, hex2).otherwise(F.lit("")))
    return F.concat(*pieces)


def long_hex(c: Column) -> Column:
    """Hex text of a long's wire form; null stays null."""
    return _varint_hex(_zigzag(c.cast("bigint")))


def string_hex(c: Column) -> Column:
    """Hex text of a string's wire form: byte-length varint, then UTF-8 bytes."""
    # A byte length below 2**31 has a zigzag form below 2**32: at most 5 groups.
    length = F.shiftleft(F.octet_length(c).cast("bigint"), 1)
    return F.concat(_varint_hex(length, 5), F.hex(F.encode(c, "UTF-8")))


def encode_flow_expr(fields: dict[str, Column] | None = None) -> Column:
    """Column expression giving each row's record as BINARY, built from hex text.

    Kept as an independent second encoder to check the batch encoder
    against; it is several times slower (string work per byte).

    ``fields`` maps flow field names to Columns (default: the columns of the
    same names). A row with any null field encodes to null, since the record
    has no nullable fields. Fields are written in wire order whatever the
    order of the input columns.
    """
    parts = []
    for name, kind in FLOW_FIELDS:
        c = fields[name] if fields and name in fields else F.col(name)
        parts.append(long_hex(c) if kind == "long" else string_hex(c))
    # concat() is null as soon as one part is null.
    return F.unhex(F.concat(*parts))


def _zigzag_np(n: np.ndarray) -> np.ndarray:
    return (n.astype(np.uint64) << np.uint64(1)) ^ (n >> 63).astype(np.uint64)


def _varint_sizes(z: np.ndarray) -> np.ndarray:
    size = np.ones(len(z), dtype=np.int64)
    for k in range(1, MAX_VARINT_BYTES):
        size += (z >> np.uint64(7 * k)) != 0
    return size


def _string_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(valid, start, length, data) of an Arrow string array."""
    valid, start, end, data = _binary_parts(arr)
    return valid, start, end - start, data


def encode_struct_batch(rows: pa.StructArray) -> pa.Array:
    """Encode one Arrow batch of flow structs into binary records (null if any field is null)."""
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    n = len(rows)
    ok = np.ones(n, dtype=bool) if rows.null_count == 0 else rows.is_valid().to_numpy(zero_copy_only=False)
    plan = []
    total = np.zeros(n, dtype=np.int64)
    for i, (name, kind) in enumerate(FLOW_FIELDS):
        col = rows.field(i)
        if kind == "long":
            valid = col.is_valid().to_numpy(zero_copy_only=False)
            vals = col.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            z = _zigzag_np(vals)
            size = _varint_sizes(z)
            plan.append((z, size, None))
            total += size
        else:
            if not (pa.types.is_string(col.type) or pa.types.is_large_string(col.type)):
                col = col.cast(pa.large_string())
            valid, start, length, data = _string_parts(col)
            length = np.where(valid, length, 0)
            z = (length.astype(np.uint64) << np.uint64(1))
            size = _varint_sizes(z)
            plan.append((z, size, (start, length, data)))
            total += size + length
        ok &= valid
    total = np.where(ok, total, 0)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(total, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    cur = offsets[:-1].copy()
    rows_ok = np.flatnonzero(ok)
    cur_ok = cur[rows_ok]
    for z, size, text in plan:
        z_ok, size_ok = z[rows_ok], size[rows_ok]
        for k in range(MAX_VARINT_BYTES):
            has = size_ok > k
            if not has.any():
                break
            b = (z_ok[has] >> np.uint64(7 * k)) & np.uint64(0x7F)
            more = size_ok[has] > k + 1
            out[cur_ok[has] + k] = (b | (more.astype(np.uint64) << np.uint64(7))).astype(np.uint8)
        cur_ok = cur_ok + size_ok
        if text is not None:
            start, length, data = text
            ln = length[rows_ok]
            tot = int(ln.sum())
            if tot:
                base = np.repeat(cur_ok - np.concatenate(([0], np.cumsum(ln)[:-1])), ln)
                src = np.repeat(start[rows_ok] - np.concatenate(([0], np.cumsum(ln)[:-1])), ln)
                step = np.arange(tot, dtype=np.int64)
                out[base + step] = data[src + step]
            cur_ok = cur_ok + ln
    nulls = int(n - ok.sum())
    validity = pa.py_buffer(np.packbits(ok, bitorder="little")) if nulls else None
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [validity, pa.py_buffer(offsets), pa.py_buffer(out)], null_count=nulls
    )


@F.arrow_udf(T.BinaryType())
def _encode_udf(rows: pa.Array) -> pa.Array:
    return encode_struct_batch(rows)


def encode_flow(fields: dict[str, Column] | None = None) -> Column:
    """Column giving each row's record as BINARY, encoded in Arrow batches.

    ``fields`` maps flow field names to Columns (default: the columns of the
    same names). A row with any null field encodes to null, since the record
    has no nullable fields. Fields are written in wire order whatever the
    order of the input columns. Encoding runs vectorized over whole Arrow
    batches: a varint costs a few array operations per batch, not per row.
    """
    cols = []
    for name, kind in FLOW_FIELDS:
        c = fields[name] if fields and name in fields else F.col(name)
        cols.append(c.cast("bigint" if kind == "long" else "string").alias(name))
    return _encode_udf(F.struct(*cols))


# ---------------------------------------------------------------- decoding

# Fields of the decoder's result: a malformed flag, the count of bytes left
# after a complete record, then the flow fields with strings still as bytes
# (UTF-8 is checked JVM-side with is_valid_utf8).
DECODED_RAW_SCHEMA = T.StructType(
    [T.StructField("malformed", T.BooleanType(), True), T.StructField("trailing_bytes", T.LongType(), True)]
    + [
        T.StructField(n, T.BinaryType() if t == "string" else T.LongType(), True)
        for n, t in FLOW_FIELDS
    ]
)


def _binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(valid, start, end, data) views of an Arrow binary array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n = len(values)
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    bufs = values.buffers()
    off_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(bufs[1], dtype=off_type)[values.offset : values.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return valid, offsets[:-1], offsets[1:], data


class _Cursor:
    """One read position per row, advanced field by field over a batch."""

    def __init__(self, valid: np.ndarray, start: np.ndarray, end: np.ndarray, data: np.ndarray):
        self.pos = start.copy()
        self.end = end
        self.data = data
        self.ok = valid.copy()
        self.malformed = np.zeros(len(valid), dtype=bool)

    def _fail(self, rows: np.ndarray) -> None:
        self.malformed[rows] = True
        self.ok[rows] = False

    def varint(self) -> np.ndarray:
        """Read one zigzag varint from every row still ok; returns int64."""
        z = np.zeros(len(self.pos), dtype=np.uint64)
        active = np.flatnonzero(self.ok)
        at = self.pos[active]
        for k in range(MAX_VARINT_BYTES):
            inside = at < self.end[active]
            if not inside.all():
                self._fail(active[~inside])
                active, at = active[inside], at[inside]
            b = self.data[at].astype(np.uint64)
            z[active] |= (b & np.uint64(0x7F)) << np.uint64(7 * k)
            at = at + 1
            more = b >= 0x80
            stop = ~more
            self.pos[active[stop]] = at[stop]
            active, at = active[more], at[more]
            if active.size == 0:
                break
        else:
            # Still continuing after ten bytes: not a 64-bit varint.
            self._fail(active)
        return (z >> np.uint64(1)).astype(np.int64) ^ -((z & np.uint64(1)).astype(np.int64))

    def string(self) -> tuple[np.ndarray, np.ndarray]:
        """Read one string; returns (start, length) into the data buffer."""
        length = self.varint()
        bad = self.ok & ((length < 0) | (length > self.end - self.pos))
        if bad.any():
            self._fail(np.flatnonzero(bad))
        start = self.pos.copy()
        length = np.where(self.ok, length, 0)
        self.pos = self.pos + length
        return start, length


def _binary_array(data: np.ndarray, start: np.ndarray, length: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Arrow binary array of data[start:start+length] for kept rows, null elsewhere."""
    length = np.where(keep, length, 0)
    offsets = np.zeros(len(length) + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        # Index of every output byte in the input buffer, one gather for all rows.
        idx = np.repeat(start - offsets[:-1], length) + np.arange(total, dtype=np.int64)
        out = data[idx]
    else:
        out = np.zeros(0, dtype=np.uint8)
    nulls = int(len(keep) - keep.sum())
    validity = pa.py_buffer(np.packbits(keep, bitorder="little")) if nulls else None
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(keep), [validity, pa.py_buffer(offsets), pa.py_buffer(out)], null_count=nulls
    )


def _long_array(values: np.ndarray, keep: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.int64(), mask=~keep)


def decode_batch(values: pa.Array) -> pa.StructArray:
    """Decode one Arrow batch of binary records into a struct per row.

    Null input gives a row with every field null and malformed false. A value
    whose record cannot be read whole (bytes run out, a string length is
    negative or past the end, a varint runs past ten bytes) gives malformed
    true and null fields. Bytes after a complete record are counted in
    trailing_bytes and otherwise ignored.
    """
    valid, start, end, data = _binary_parts(values)
    cur = _Cursor(valid, start, end, data)
    raw: list[tuple[str, str, object]] = []
    for name, kind in FLOW_FIELDS:
        if kind == "long":
            raw.append((name, kind, cur.varint()))
        else:
            raw.append((name, kind, cur.string()))
    keep = cur.ok
    arrays = [
        pa.array(cur.malformed, type=pa.bool_(), mask=~valid),
        _long_array(np.where(keep, end - cur.pos, 0), keep),
    ]
    for name, kind, got in raw:
        if kind == "long":
            arrays.append(_long_array(got, keep))
        else:
            s, ln = got
            arrays.append(_binary_array(data, s, ln, keep))
    names = [f.name for f in DECODED_RAW_SCHEMA.fields]
    return pa.StructArray.from_arrays(arrays, names=names)


def _decode_values(values: pa.Array) -> pa.Array:
    return decode_batch(values)


# The decoder is a pure function, but declared non-deterministic so the
# optimizer never copies it: a filter on a decoded field would otherwise be
# pushed below the projection and run the decoder a second time.
_decode_udf = F.arrow_udf(_decode_values, DECODED_RAW_SCHEMA).asNondeterministic()


def decode_struct(value: Column) -> Column:
    """Struct Column of the raw decode of a binary record column."""
    return _decode_udf(value)


def native_avro_available(spark) -> bool:
    """Whether Spark's own from_avro can run in this session (spark-avro loaded).

    The functions are listed even without the module; only analysing a real
    call tells.
    """
    try:
        from pyspark.sql.avro.functions import from_avro

        spark.range(0).select(from_avro(F.lit(b"").cast("binary"), '"long"')).schema
        return True
    except Exception:
        return False


def native_decode_struct(value: Column, mode: str = "FAILFAST") -> Column:
    """Spark's JVM-side from_avro over the record schema (needs spark-avro).

    FAILFAST fails on a record that cannot be read; PERMISSIVE gives null.
    Strings are not checked for valid UTF-8 by the Avro reader; callers
    check them with is_valid_utf8 as for the batch decoder.
    """
    from pyspark.sql.avro.functions import from_avro

    from flowlane.schema import avro_schema_json

    return from_avro(value, avro_schema_json(), {"mode": mode})
