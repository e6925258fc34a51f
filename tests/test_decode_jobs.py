"""Jobs that decode payloads, compared with a brute-force Python decode."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from flowlane.plans import jobs
from flowlane.schema import FLOW_COLUMNS
from tests import brute
from tests.plain_codec import decode_record


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_flow_messages(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = Counter(tuple(r) for r in jobs.decode_flow_messages(spark, d).collect())
    want = Counter()
    for pos, r in brute.distinct_positions(brute.log_rows(d), {"netflow.raw"}).items():
        status, rec, _ = decode_record(r["value"])
        fields = tuple(None for _ in FLOW_COLUMNS) if status == "null" else tuple(rec[c] for c in FLOW_COLUMNS)
        want[pos + fields] += 1
    assert got == want


def test_decoding_a_malformed_topic_fails(spark, sf0001):
    with pytest.raises(PySparkException, match="malformed flow payload"):
        jobs.decode_flow_messages(spark, sf0001, topics=("netflow.legacy",)).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_message_report(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.topic, r.partition): tuple(r)[2:] for r in jobs.malformed_message_report(spark, d).collect()}
    want = {}
    for (topic, part, _), r in brute.distinct_positions(brute.log_rows(d)).items():
        status, _, trailing = decode_record(r["value"])
        m, n, bad, ok, tr = want.get((topic, part), (0, 0, 0, 0, 0))
        want[(topic, part)] = (
            m + 1, n + (status == "null"), bad + (status == "malformed"), ok + (status == "ok"),
            tr + (status == "ok" and trailing > 0),
        )
    assert got == want
    assert any(v[2] > 0 for v in want.values())


def test_arrival_lag_report(spark, sf001):
    got = {r.topic: tuple(r)[1:] for r in jobs.arrival_lag_report(spark, sf001).collect()}
    want = {}
    for (topic, _, _), r in brute.distinct_positions(brute.log_rows(sf001)).items():
        status, rec, _ = decode_record(r["value"])
        if status != "ok":
            continue
        end = brute.parse_time(rec["timestamp_end"])
        lag = None if end is None else round((r["timestamp"] - end).total_seconds() * 1_000_000)
        d, u, late, early, mx = want.get(topic, (0, 0, 0, 0, None))
        want[topic] = (
            d + 1, u + (lag is None), late + (lag is not None and lag > 60_000_000),
            early + (lag is not None and lag < 0), mx if lag is None else (lag if mx is None else max(mx, lag)),
        )
    assert got == want


def test_flow_ingest_lands_every_position_once(spark, sf001):
    got = Counter(tuple(r) for r in jobs.flow_ingest(spark, sf001).collect())
    assert got == brute.landed(sf001, {"netflow.raw"})


def test_ingest_protocol_totals(spark, sf0001):
    got = {r.ip_proto: tuple(r)[1:] for r in jobs.ingest_protocol_totals(spark, sf0001).collect()}
    want = {}
    for row, n in brute.landed(sf0001, {"netflow.raw"}).items():
        rec = dict(zip(FLOW_COLUMNS, row))
        rows, fl, pk, by = want.get(rec["ip_proto"], (0, None, None, None))

        def add(a, b):
            return a if b is None else (b * n if a is None else a + b * n)

        want[rec["ip_proto"]] = (rows + n, add(fl, rec["flows"]), add(pk, rec["packets"]), add(by, rec["bytes"]))
    assert got == want


def test_flow_ingest_quarantine(spark, sf001):
    quarantined = jobs.flow_ingest_quarantine(spark, sf001)
    got = {(r.topic, r.partition, r.offset): bytes(r.value) for r in quarantined.collect()}
    want = {}
    for pos, r in brute.distinct_positions(brute.log_rows(sf001)).items():
        if decode_record(r["value"])[0] == "malformed":
            want[pos] = r["value"]
    assert got == want and want


def test_round_trip_equals_input(spark, odd):
    got = Counter(tuple(r) for r in jobs.encode_decode_round_trip(spark, odd).collect())
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{odd}/flow_records.parquet").to_pylist()
    want = Counter(tuple(r[c] for c in FLOW_COLUMNS) for r in rows if all(r[c] is not None for c in FLOW_COLUMNS))
    assert got == want
