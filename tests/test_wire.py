"""Golden bytes and edge cases of the binary flow record codec."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlane.functions import wire
from flowlane.schema import FLOW_COLUMNS, FLOW_SCHEMA
from tests.plain_codec import decode_record, encode_record, zigzag_varint

GOLDEN = {
    "event_type": "purge",
    "peer_ip_src": "192.168.0.1",
    "ip_src": "127.0.0.1",
    "ip_dst": "10.124.7.1",
    "port_src": 80,
    "port_dst": 8080,
    "tcp_flags": 1,
    "ip_proto": "udp",
    "timestamp_start": "2021-07-15 19:35:23.000000",
    "timestamp_end": "2021-11-25 20:20:12.382551",
    "timestamp_arrival": "2021-11-25 20:20:12.382551",
    "export_proto_seqno": 3616409109,
    "export_proto_version": 10,
    "packets": 1,
    "flows": 1,
    "bytes": 80,
    "writer_id": "nflw-avroec01",
}
GOLDEN_HEX = (
    "0a7075726765" "163139322e3136382e302e31" "123132372e302e302e31" "1431302e3132342e372e31"
    "a001" "a07e" "02" "06756470"
    "34323032312d30372d31352031393a33353a32332e303030303030"
    "34323032312d31312d32352032303a32303a31322e333832353531"
    "34323032312d31312d32352032303a32303a31322e333832353531"
    "aa98f0f81a" "14" "02" "02" "a001" "1a6e666c772d6176726f65633031"
)
# Long values and their wire bytes.
BOUNDARIES = [
    (0, "00"), (-1, "01"), (63, "7e"), (64, "8001"), (-64, "7f"), (-65, "8101"),
    (8191, "fe7f"), (8192, "808001"),
    (9223372036854775807, "feffffffffffffffff01"), (-9223372036854775808, "ffffffffffffffffff01"),
]


@pytest.mark.parametrize("encoder", [wire.encode_flow, wire.encode_flow_expr])
def test_golden_record_encodes(spark, encoder):
    df = spark.createDataFrame([tuple(GOLDEN[c] for c in FLOW_COLUMNS)], FLOW_SCHEMA)
    got = df.select(F.lower(F.hex(encoder())).alias("h")).first().h
    assert got == GOLDEN_HEX
    assert len(bytes.fromhex(got)) == 153


def test_batch_encoder_matches_plain_codec():
    rng = random.Random(11)
    rows = []
    for i in range(500):
        row = {}
        for name, kind in wire.FLOW_FIELDS:
            if kind == "long":
                row[name] = rng.choice([0, -1, 63, 64, -65, 8192, 2**63 - 1, -(2**63), rng.randint(-(2**63), 2**63 - 1)])
            else:
                row[name] = "".join(rng.choice("xé漢 ") for _ in range(rng.randint(0, 30)))
        if i % 50 == 0:
            row[rng.choice(FLOW_COLUMNS)] = None
        rows.append(row)
    batch = pa.StructArray.from_arrays(
        [pa.array([r[c] for r in rows], type=pa.int64() if k == "long" else pa.string()) for c, k in wire.FLOW_FIELDS],
        names=FLOW_COLUMNS,
    )
    got = wire.encode_struct_batch(batch).to_pylist()
    assert got == [encode_record(r) for r in rows]


def test_long_boundaries_encode(spark):
    df = spark.createDataFrame([(v,) for v, _ in BOUNDARIES], "n bigint")
    got = [r.h for r in df.select(F.lower(F.hex(F.unhex(wire.long_hex(F.col("n"))))).alias("h")).collect()]
    assert got == [h for _, h in BOUNDARIES]
    for v, h in BOUNDARIES:
        assert zigzag_varint(v).hex() == h


def test_string_forms(spark):
    df = spark.createDataFrame([("",), ("é",), ("x" * 5000,)], "s string")
    got = [r.h for r in df.select(F.lower(F.hex(F.unhex(wire.string_hex(F.col("s"))))).alias("h")).collect()]
    assert got[0] == "00" and got[1] == "04c3a9"
    assert got[2] == (zigzag_varint(5000) + b"x" * 5000).hex()


@pytest.mark.parametrize("encoder", [wire.encode_flow, wire.encode_flow_expr])
def test_null_field_gives_null_value(spark, encoder):
    row = dict(GOLDEN, bytes=None)
    df = spark.createDataFrame([tuple(row[c] for c in FLOW_COLUMNS)], FLOW_SCHEMA)
    assert df.select(encoder().alias("v")).first().v is None


def _decode_py(values):
    return wire.decode_batch(pa.array(values, type=pa.binary())).to_pylist()


def test_golden_record_decodes():
    out = _decode_py([bytes.fromhex(GOLDEN_HEX), bytes.fromhex(GOLDEN_HEX) + b"\x00\x01", None])
    assert out[0]["malformed"] is False and out[0]["trailing_bytes"] == 0
    for c in FLOW_COLUMNS:
        v = out[0][c]
        assert (v.decode() if isinstance(v, bytes) else v) == GOLDEN[c]
    assert out[1]["trailing_bytes"] == 2 and out[1]["port_dst"] == 8080
    assert out[2]["malformed"] is None and out[2]["event_type"] is None


@pytest.mark.parametrize(
    "bad",
    [
        b"",
        bytes.fromhex(GOLDEN_HEX)[:-1],
        bytes.fromhex("01"),  # negative string length
        bytes.fromhex("7e") + b"ab",  # length past the end
        bytes.fromhex("0a7075726765" * 4) + b"\xff" * 11,  # varint longer than 10 bytes
    ],
)
def test_malformed_values(bad):
    out = _decode_py([bad])[0]
    assert out["malformed"] is True
    assert all(out[c] is None for c in FLOW_COLUMNS)


def test_random_records_match_plain_codec():
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        row = {}
        for name, kind in wire.FLOW_FIELDS:
            if kind == "long":
                row[name] = rng.choice([0, -1, rng.randint(-(2**63), 2**63 - 1), rng.randint(0, 300)])
            else:
                row[name] = "".join(rng.choice("ab é漢 ") for _ in range(rng.randint(0, 40)))
        rows.append(row)
    blobs = [encode_record(r) for r in rows]
    # Cut some records short and append junk to others.
    blobs += [b[: rng.randint(0, len(b) - 1)] for b in blobs[:50]] + [b + b"junk" for b in blobs[50:60]]
    out = _decode_py(blobs)
    for blob, got in zip(blobs, out):
        status, want, trailing = decode_record(blob)
        if status == "malformed":
            assert got["malformed"] is True
        else:
            assert got["malformed"] is False and got["trailing_bytes"] == trailing
            for c in FLOW_COLUMNS:
                v = got[c]
                assert (v.decode() if isinstance(v, bytes) else v) == want[c]
