"""Which messages an ingest landed, and the backfill of those that it skipped."""

from collections import Counter, defaultdict
from itertools import groupby

import pytest

from flowlane.operators import coverage
from flowlane.plans import jobs
from flowlane.schema import FLOW_COLUMNS
from flowlane.sources import log as msglog
from flowlane.streaming.backfill import backfill
from tests import brute
from tests.plain_codec import decode_record


def plain_runs(offsets, ranges):
    """Runs of neighbouring offsets with equal landings other than one."""
    mark = max(e for _, e in ranges)
    judged = [(o, sum(s <= o < e for s, e in ranges)) for o in sorted(set(offsets)) if o < mark]
    runs = [(n, [o for o, _ in own]) for n, own in groupby(judged, key=lambda x: x[1])]
    return {(own[0], own[-1], len(own), n) for n, own in runs if n != 1}


@pytest.mark.parametrize("slice_size", [3, 16, 1 << 14])
def test_runs_continue_over_slices(spark, monkeypatch, slice_size):
    monkeypatch.setattr(coverage, "SLICE", slice_size)
    logs = {0: [o for o in range(5, 200) if o % 7] + [6, 6], 1: list(range(100)), 2: [1, 50, 90], 3: [4]}
    ranges = {0: [(40, 60), (60, 61), (55, 120), (130, 131), (150, 150), (160, 180)], 1: [(0, 100)], 2: [(89, 95), (90, 91)]}
    log = spark.createDataFrame([("t", p, o) for p, own in logs.items() for o in own], "topic string, partition int, offset long")
    covered = spark.createDataFrame([("t", p, s, e) for p, own in ranges.items() for s, e in own], "topic string, partition int, start_offset long, end_offset long")
    found = defaultdict(set)
    for r in coverage.coverage_runs(log, covered).collect():
        found[r.partition].add((r.first_offset, r.last_offset, r.messages, r.landings))
    assert found == {p: plain for p in ranges if (plain := plain_runs(logs[p], ranges[p]))}


def test_long_ranges_cost_no_more_than_short_ones(spark, monkeypatch):
    """Ranges over far more slices than there are messages: work for each slice of a range would never end."""
    monkeypatch.setattr(coverage, "SLICE", 4)
    far = 1 << 50
    offsets = [0, 1, 5, 6, 7, 9, 40, far - 1, far, far + 9, far + 10]
    ranges = [(0, far), (5, far + 10), (6, far), (7, 9), (far + 10, far + 11)]
    log = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    covered = spark.createDataFrame([("t", 0, *r) for r in ranges], "topic string, partition int, start_offset long, end_offset long")
    found = {(r.first_offset, r.last_offset, r.messages, r.landings) for r in coverage.coverage_runs(log, covered).collect()}
    assert found == plain_runs(offsets, ranges)
    apart = [(1, 2), (3, 6), (7, far), (far + 5, far + 10)]
    chosen = spark.createDataFrame([("t", 0, *r) for r in apart], "topic string, partition int, start_offset long, end_offset long")
    inside = sorted(r.offset for r in coverage.messages_in(log, chosen).collect())
    assert inside == [o for o in offsets if any(s <= o < e for s, e in apart)]


def skipped_messages(folder, topic):
    import pyarrow.parquet as pq

    ranges = defaultdict(list)
    for c in pq.read_table(f"{folder}/ingest_commits.parquet").to_pylist():
        ranges[c["topic"], c["partition"]].append((c["start_offset"], c["end_offset"]))
    for (t, p, o), r in brute.distinct_positions(brute.log_rows(folder), {topic}).items():
        own = ranges.get((t, p), [])
        if own and o < max(e for _, e in own) and not any(s <= o < e for s, e in own):
            status, record, _ = decode_record(r["value"])
            yield (t, p, o, *(None if status == "null" else record[c] for c in FLOW_COLUMNS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_decodes_what_no_commit_covers(spark, data_root, folder):
    found = Counter(map(tuple, jobs.ingest_backfill(spark, f"{data_root}/{folder}").collect()))
    assert found == Counter(skipped_messages(f"{data_root}/{folder}", "netflow.raw")) and found


def test_a_second_backfill_appends_nothing_and_a_broken_one_continues(spark, odd, scratch):
    log = msglog.read_log(spark, jobs.messages_path(odd)).filter("topic = 'netflow.raw'")
    commits = jobs.read_table(spark, odd, "ingest_commits")
    job = jobs.ingest_job(spark, f"{scratch}/skipped", "backfill_twice")
    # As if an earlier run had broken off after copying some of the skipped messages.
    some = coverage.coverage_runs(log, coverage.committed_ranges(commits)).filter("landings = 0").selectExpr("topic", "partition", "first_offset start_offset", "first_offset + 1 end_offset")
    msglog.write_log(coverage.messages_in(log, some), job.source)

    assert not backfill(spark, log, commits, job).isEmpty()
    landed = Counter(map(tuple, spark.read.table(job.table).collect()))
    assert landed == Counter(row[3:] for row in skipped_messages(odd, "netflow.raw"))
    assert backfill(spark, log, commits, job).isEmpty()
    assert spark.read.table(job.table).count() == sum(landed.values())
