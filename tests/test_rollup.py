"""The hourly rollup against plain sums, with late flows, other batches, restarts and repeated batches."""

import shutil
from collections import defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from flowlane.plans import jobs
from flowlane.sources import log as msglog
from flowlane.streaming.rollup import read_rollup, start_rollup
from tests import brute
from tests.plain_codec import decode_record


def plain_rollup(folder):
    hours = defaultdict(lambda: [0, 0, 0, 0])
    for r in brute.distinct_positions(brute.log_rows(folder), {"netflow.raw"}).values():
        status, flow, _ = decode_record(r["value"])
        if status == "null":
            continue
        end = brute.parse_time(flow["timestamp_end"])
        row = hours[flow["peer_ip_src"], end and end.replace(minute=0, second=0, microsecond=0)]
        for i, n in enumerate([1, flow["flows"], flow["packets"], flow["bytes"]]):
            row[i] += n
    return {(*k, *v) for k, v in hours.items()}


def rows(df):
    found = [(r[0], r[1] and r[1].astimezone(timezone.utc), *r[2:]) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_equals_plain_sums(spark, data_root, folder):
    assert rows(jobs.exporter_rollup_stream(spark, f"{data_root}/{folder}")) == plain_rollup(f"{data_root}/{folder}")


def test_late_flows_restarts_and_a_repeated_batch(spark, odd, scratch):
    log = msglog.read_log(spark, jobs.messages_path(odd), "netflow.raw")

    def run(checkpoint="ckpt"):
        stream = msglog.topic_scan(spark, f"{scratch}/log", "netflow.raw", stream=True, dedupe=False).select("topic", "partition", "offset", "value")
        start_rollup(msglog.stream_distinct_positions(stream), f"{scratch}/table", f"{scratch}/{checkpoint}", {"availableNow": True}).awaitTermination()

    late = F.col("offset") % 3 == 0
    log.filter(~late).write.mode("append").parquet(f"{scratch}/log")
    run()
    before = rows(read_rollup(spark, f"{scratch}/table"))
    log.filter(late | (F.col("offset") % 5 == 0)).write.mode("append").parquet(f"{scratch}/log")
    run()
    assert rows(read_rollup(spark, f"{scratch}/table")) == plain_rollup(odd) != before
    # As if the driver had been lost after the write: the last batch has no commit and runs again.
    last_commit = lambda folder, names: [n for n in names if folder.endswith("commits") and n in ("1", ".1.crc")]
    shutil.copytree(f"{scratch}/ckpt", f"{scratch}/copy", ignore=last_commit)
    run("copy")
    assert spark.read.parquet(f"{scratch}/table").groupBy("peer_ip_src", "hour", "batch").count().filter("count > 1").count() > 0
    assert rows(read_rollup(spark, f"{scratch}/table")) == plain_rollup(odd)
