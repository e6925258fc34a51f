"""Streaming ingest: start points, restarts, caps, triggers and table layout."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from flowlane.schema import ENVELOPE_SCHEMA, FLOW_COLUMNS
from flowlane.session import setting
from flowlane.sources.log import read_log, topic_publish
from flowlane.streaming.ingest import (
    AVAILABLE_NOW,
    MOUNTED_DISK_FILES,
    PROGRESS_FILES,
    IngestJob,
    ingest_once,
    progress_files,
    run_ingest,
    sink_options,
)
from tests.plain_codec import encode_record

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def flow(i: int, proto: str = "tcp") -> dict:
    return {
        "event_type": "purge", "peer_ip_src": f"10.0.0.{i % 7}", "ip_src": "10.1.1.1", "ip_dst": "10.2.2.2",
        "port_src": 80, "port_dst": -1, "tcp_flags": i % 256, "ip_proto": proto,
        "timestamp_start": "2026-03-02 00:00:00", "timestamp_end": f"2026-03-02 00:00:0{i % 10}.5",
        "timestamp_arrival": "2026-03-02T00:00:01.000001Z", "export_proto_seqno": i, "export_proto_version": 10,
        "packets": i, "flows": 1, "bytes": 2**62 + i, "writer_id": "w é " * (i % 3),
    }


def messages(n: int, topic: str = "t", partitions: int = 3, start: int = 0, protos=("tcp", "UDP", None)):
    """Made-up log rows: one flow per offset, a null value and a trailing-bytes value mixed in."""
    rows = []
    for i in range(start, start + n):
        f = flow(i, protos[i % len(protos)] if protos[i % len(protos)] else "icmp")
        value = encode_record(f)
        if i % 17 == 5:
            value = None
        elif i % 13 == 3:
            value = value + b"\x00\x07"
        rows.append((None, value, topic, i % partitions, i // partitions, T0 + timedelta(seconds=i), 0))
    return rows


def landed_multiset(rows) -> Counter:
    from tests.plain_codec import decode_record

    seen, out = set(), Counter()
    for r in rows:
        if (r[2], r[3], r[4]) in seen:
            continue
        seen.add((r[2], r[3], r[4]))
        status, rec, _ = decode_record(r[1])
        out[tuple(None for _ in FLOW_COLUMNS) if status == "null" else tuple(rec[c] for c in FLOW_COLUMNS)] += 1
    return out


def append(spark, rows, path, rows_per_file=None):
    w = spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append")
    if rows_per_file:
        w = w.option("maxRecordsPerFile", rows_per_file)
    w.parquet(path)


def job(scratch, name="t_flows", **kw):
    kw.setdefault("trigger", AVAILABLE_NOW)
    return IngestJob(source=f"{scratch}/log", topics="t", table=f"flows.{name}_{os.path.basename(scratch)[4:]}",
                     location=f"{scratch}/table", checkpoint=f"{scratch}/ckpt", **kw)


def test_copies_land_once_and_table_is_zstd(spark, scratch):
    rows = messages(60)
    rows += rows[:7]  # exact copies of positions
    append(spark, rows, f"{scratch}/log")
    j = job(scratch)
    got = Counter(tuple(r) for r in ingest_once(spark, j).collect())
    assert got == landed_multiset(rows)
    metas = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/table/*.parquet")]
    codecs = {m.row_group(g).column(c).compression for m in metas for g in range(m.num_row_groups) for c in range(m.num_columns)}
    assert codecs == {"ZSTD"}


def test_resume_lands_everything_once(spark, scratch):
    a, b = messages(40), messages(40, start=40)
    append(spark, a, f"{scratch}/log")
    j = job(scratch, "resume")
    run_ingest(spark, j)
    append(spark, b, f"{scratch}/log")
    run_ingest(spark, j)
    before = spark.read.table(j.table).count()
    run_ingest(spark, j)
    got = Counter(tuple(r) for r in spark.read.table(j.table).collect())
    assert got == landed_multiset(a + b) and sum(got.values()) == before


def test_start_at_latest_skips_present_messages(spark, scratch):
    a, b, c = messages(30), messages(30, start=30), messages(30, start=60)
    append(spark, a, f"{scratch}/log")
    j = job(scratch, "latest", starting="latest")
    run_ingest(spark, j)
    assert spark.read.table(j.table).count() == 0
    append(spark, b, f"{scratch}/log")
    run_ingest(spark, j)
    append(spark, c, f"{scratch}/log")
    run_ingest(spark, j)  # a restart keeps the first marks
    got = Counter(tuple(r) for r in spark.read.table(j.table).collect())
    assert got == landed_multiset(b + c)


def test_rate_cap_defers_and_never_drops(spark, scratch):
    rows = messages(90)
    append(spark, rows, f"{scratch}/log", rows_per_file=10)
    j = job(scratch, "capped", max_records=40, log_rows_per_file=10, dedupe_positions=False)
    queries = run_ingest(spark, j)
    sizes = [p["numInputRows"] for p in queries[0].recentProgress if p["numInputRows"]]
    assert max(sizes) <= 40 and sum(sizes) == 90 and len(sizes) >= 3
    got = Counter(tuple(r) for r in spark.read.table(j.table).collect())
    assert got == landed_multiset(rows)


def test_small_capped_batches_keep_their_state_in_few_partitions(spark, scratch):
    rows = messages(60)
    append(spark, rows + rows[::7], f"{scratch}/log", rows_per_file=10)
    j = job(scratch, "capped_state", max_records=20, log_rows_per_file=10)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    query = run_ingest(spark, j)[0]
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress if p["numInputRows"]} == {1}
    assert max(p["numInputRows"] for p in query.recentProgress) <= 20
    assert Counter(map(tuple, spark.read.table(j.table).collect())) == landed_multiset(rows)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual != "1"


def test_progress_on_a_mounted_disk_is_written_the_quick_way(spark, scratch):
    def way(j):
        with progress_files(spark, j):
            return spark.conf.get(PROGRESS_FILES, None)

    rows = messages(60)
    j = job(scratch, "progress", max_records=20, log_rows_per_file=10)
    assert way(j) == MOUNTED_DISK_FILES
    assert way(IngestJob(**{**j.__dict__, "checkpoint": "hdfs://nodes/progress"})) is None
    usual = MOUNTED_DISK_FILES.replace("FileSystemBased", "FileContextBased")
    append(spark, rows[:30], f"{scratch}/log", rows_per_file=10)
    with setting(spark, PROGRESS_FILES, usual):
        assert way(j) == usual
        run_ingest(spark, j)
    append(spark, rows[20:], f"{scratch}/log", rows_per_file=10)
    run_ingest(spark, j)  # goes on from progress written the usual way
    assert Counter(map(tuple, spark.read.table(j.table).collect())) == landed_multiset(rows)
    assert spark.conf.get(PROGRESS_FILES, None) is None


def test_timed_trigger(spark, scratch):
    rows = messages(20)
    append(spark, rows, f"{scratch}/log")
    j = job(scratch, "timed", trigger="1 second")
    got = Counter(tuple(r) for r in ingest_once(spark, j).collect())
    assert got == landed_multiset(rows)


def test_new_checkpoint_on_filled_table_fails(spark, scratch):
    append(spark, messages(10), f"{scratch}/log")
    j = job(scratch, "owned")
    run_ingest(spark, j)
    other = IngestJob(**{**j.__dict__, "checkpoint": f"{scratch}/other_ckpt"})
    with pytest.raises(RuntimeError, match="checkpoint"):
        run_ingest(spark, other)
    assert spark.read.table(j.table).count() == 10


def test_lost_checkpoint_fails_instead_of_skipping(spark, scratch):
    log = f"{scratch}/log"
    append(spark, messages(30), log)
    first = job(scratch, "t_lost")
    run_ingest(spark, first)
    os.rename(first.checkpoint, f"{first.checkpoint}-lost")
    with pytest.raises(RuntimeError, match="would skip batches"):
        run_ingest(spark, first)


def test_copies_of_a_later_run_do_not_land(spark, scratch):
    log = f"{scratch}/log"
    append(spark, messages(20), log)
    ingest = job(scratch, "t_late_copies")
    run_ingest(spark, ingest)
    append(spark, messages(25), log)
    assert ingest_once(spark, ingest).count() == 25


def test_timed_run_ends_beside_another_topic(spark, scratch):
    log = f"{scratch}/log"
    append(spark, messages(20), log)
    append(spark, messages(20, topic="other"), log)
    assert ingest_once(spark, job(scratch, "t_two_topics", trigger="1 second")).count() == 20


def test_published_offsets_are_those_in_the_log(spark, scratch):
    log = f"{scratch}/log"
    values = spark.range(30).selectExpr("cast(cast(id AS string) AS binary) AS value")
    sent = topic_publish(values, log, "t")
    first = {(r.partition, r.offset, bytes(r.value)) for r in sent.collect()}
    again = topic_publish(values, log, "t", existing=read_log(spark, log))
    second = {(r.partition, r.offset, bytes(r.value)) for r in again.collect()}
    assert first | second == {(r.partition, r.offset, bytes(r.value)) for r in read_log(spark, log).collect()}
    assert len(first | second) == 60


def test_malformed_payload_fails_the_ingest(spark, scratch):
    rows = messages(10) + [(None, b"\x01", "t", 0, 99, T0, 0)]  # made-up malformed payload
    append(spark, rows, f"{scratch}/log")
    with pytest.raises(Exception, match="malformed flow payload"):
        run_ingest(spark, job(scratch, "bad"))


def test_fanout_partitions_without_shuffle_or_sort(spark, scratch):
    rows = messages(45, protos=("tcp", "UDP", None, ""))
    rows += [(None, encode_record(flow(100, "")), "t", 0, 500, T0, 0)]
    append(spark, rows, f"{scratch}/log")
    j = job(scratch, "fanout", partition_by=("ip_proto",), dedupe_positions=False)
    queries = run_ingest(spark, j)
    plan = queries[0]._jsq.explainInternal(False)
    assert "Exchange" not in plan and "Sort " not in plan
    dirs = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/table/ip_proto_key=*"))
    # Null values (all-null rows from deletion markers) get a partition of their own, empty text another.
    assert [d.split("=", 1)[1].replace("%3D", "=") for d in dirs] == ["=", "=UDP", "=icmp", "=tcp", "__HIVE_DEFAULT_PARTITION__"]
    got = Counter(tuple(r[c] for c in FLOW_COLUMNS) for r in spark.read.table(j.table).collect())
    assert got == landed_multiset(rows)


def test_clustered_distribution_shuffles_by_partition_values(spark, scratch):
    append(spark, messages(30), f"{scratch}/log")
    j = job(scratch, "clustered", partition_by=("ip_proto",), distribution="clustered", dedupe_positions=False)
    queries = run_ingest(spark, j)
    plan = queries[0]._jsq.explainInternal(False)
    assert "Exchange hashpartitioning(ip_proto" in plan


def test_copies_never_land_and_the_memory_of_positions_grows_with_gaps(spark, scratch):
    from flowlane.sources import positions

    rows = messages(900)
    late = messages(1500, start=900)
    j = job(scratch, "copies")
    append(spark, rows + rows[::7], f"{scratch}/log")
    run_ingest(spark, j)
    append(spark, late + rows[::5] + late[:20], f"{scratch}/log")
    query = run_ingest(spark, j)[0]
    assert Counter(map(tuple, spark.read.table(j.table).collect())) == landed_multiset(rows + late)
    # One entry for each partition, whatever the number of messages.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    read = [i % 5 != 0 for i in range(positions.BLOCK)]
    assert positions.from_runs(positions.runs_of(read)).tolist() == read
    assert positions.runs_of(positions.from_runs([0, positions.BLOCK])) == [0, positions.BLOCK]


def test_an_empty_topic_name_is_found_again(spark, scratch):
    sent = topic_publish(spark.createDataFrame([(b"a",), (b"b",)], "value binary"), f"{scratch}/log", "")
    assert sorted(bytes(r.value) for r in read_log(spark, f"{scratch}/log", "").filter("topic = ''").collect()) == [b"a", b"b"]
    assert sent.count() == 2 and read_log(spark, f"{scratch}/log", "t").count() == 0


def test_a_lost_checkpoint_of_the_quarantine_is_refused(spark, scratch):
    append(spark, messages(5) + [(None, b"", "t", 1, 77, T0, 0)], f"{scratch}/log")  # made-up bad payload
    j = job(scratch, "lost", on_malformed="quarantine")
    j.quarantine_table, j.quarantine_location = j.table + "_q", f"{scratch}/quarantine"
    run_ingest(spark, j)
    os.rename(f"{scratch}/ckpt/quarantine", f"{scratch}/elsewhere")
    with pytest.raises(RuntimeError, match="would skip batches"):
        run_ingest(spark, j)


def test_avro_data_files(spark, scratch):
    rows = messages(20)
    append(spark, rows, f"{scratch}/log")
    j = job(scratch, "avro", fmt="avro")
    got = Counter(tuple(r) for r in ingest_once(spark, j).collect())
    assert got == landed_multiset(rows)
    data = [f for f in os.listdir(f"{scratch}/table") if not f.startswith((".", "_"))]
    assert data and all(f.endswith(".avro") for f in data)
    with open(os.path.join(f"{scratch}/table", data[0]), "rb") as fh:
        assert b"zstandard" in fh.read(2048)  # the container header names its codec
    assert spark.read.table(j.table).columns == FLOW_COLUMNS


def test_quarantine_sets_malformed_aside(spark, scratch):
    rows = messages(20) + [(None, b"", "t", 1, 77, T0, 0), (None, b"\x02\xff", "t", 2, 78, T0, 0)]  # made-up bad payloads
    append(spark, rows, f"{scratch}/log")
    j = job(scratch, "quarantine", on_malformed="quarantine")
    j.quarantine_table, j.quarantine_location = j.table + "_q", f"{scratch}/quarantine"
    run_ingest(spark, j)
    assert sorted((r.partition, r.offset) for r in spark.read.table(j.quarantine_table).collect()) == [(1, 77), (2, 78)]
    assert Counter(tuple(r) for r in spark.read.table(j.table).collect()) == landed_multiset(rows[:20])


def test_topic_scan_stream_equals_batch(spark, sf0001, scratch):
    from flowlane.plans.jobs import messages_path
    from flowlane.sources import log as msglog

    stream = msglog.topic_scan(spark, messages_path(sf0001), "netflow.raw", stream=True)
    q = (stream.writeStream.format("parquet").option("path", f"{scratch}/scan")
         .option("checkpointLocation", f"{scratch}/scan_ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/scan")
    batch = msglog.topic_scan(spark, messages_path(sf0001), "netflow.raw")
    assert streamed.columns == batch.columns
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_kafka_options_pass_through():
    from flowlane.sources.log import kafka_options

    opts = kafka_options("b1:9098,b2:9098", ["a", "b"], starting="latest", max_records=5_000_000,
                         extra={"kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "OAUTHBEARER"})
    assert opts == {
        "kafka.bootstrap.servers": "b1:9098,b2:9098", "subscribe": "a,b", "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000000", "kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "OAUTHBEARER",
    }


def test_a_catalog_table_format_gets_its_own_options():
    job = IngestJob("log", "t", "cat.db.flows", "", "ckpt", fmt="snapshots", write_options={"fanout-enabled": "true"})
    assert sink_options(job, "", "ckpt/flows") == {"fanout-enabled": "true", "checkpointLocation": "ckpt/flows"}
    files = IngestJob("log", "t", "db.flows", "place", "ckpt")
    assert sink_options(files, "place", "ckpt/flows") == {"compression": "zstd", "path": "place", "checkpointLocation": "ckpt/flows"}
