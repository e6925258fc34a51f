"""Address pools, draws, synthetic flows, replay and load publishing."""

from __future__ import annotations

import math
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from flowlane.plans import jobs


def ranges_df(spark, cidrs):
    return spark.createDataFrame([(i, "internal" if i % 2 == 0 else "external", c) for i, c in enumerate(cidrs)],
                                 "position int, scope string, cidr string")


def test_cidr_expand_counts(spark, sf001):
    hosts = jobs.cidr_expand(spark, sf001)
    stats = hosts.agg(F.count("*"), F.sum((F.col("scope") == "internal").cast("int")), F.min("host_index"),
                      F.max("host_index"), F.countDistinct("host_index")).first()
    assert tuple(stats) == (853025, 196907, 0, 853024, 853025)


def test_replay_without_end_repeats_the_whole_batch(spark, sf0001, scratch):
    stream = jobs.replay_batches(spark, sf0001, cycles=0)
    assert stream.isStreaming
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/replayed").option("checkpointLocation", f"{scratch}/state").start()
    deadline = time.monotonic() + 60
    while (query.lastProgress is None or query.lastProgress["batchId"] < 3) and query.isActive and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    sent = spark.read.parquet(f"{scratch}/replayed").filter("cycle <= 3")
    want = jobs.replay_batches(spark, sf0001, cycles=3)
    assert sent.count() == want.count() > 0
    assert sent.select(want.columns).exceptAll(want).count() == 0


def test_topic_publish_offsets(spark, sf001):
    sent = jobs.topic_publish(spark, sf001).cache()
    src = jobs.topic_scan(spark, sf001, "netflow.raw.smoke").select("value")
    assert Counter(r.value for r in sent.select("value").collect()) == Counter(r.value for r in src.collect())
    per = sent.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count("*").alias("n"))
    assert per.filter((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0
    assert sent.filter(F.col("key").isNotNull() | (F.col("timestampType") != 0) | (F.col("topic") != "netflow.raw.copy")).count() == 0


def test_ingest_lands_an_endless_replay_cycle_by_cycle(spark, odd):
    from collections import Counter

    from tests import brute

    once = brute.landed(odd, {"netflow.raw.smoke"})
    assert Counter(map(tuple, jobs.endless_replay_ingest(spark, odd).collect())) == Counter({k: 3 * n for k, n in once.items()})


def test_load_pipeline_encodes_once_and_replays(spark, sf0001, scratch):
    from flowlane.plans.pipelines import load_pipeline

    sent = load_pipeline(spark, jobs.read_table(spark, sf0001, "address_ranges"),
                         jobs.read_table(spark, sf0001, "value_domains"), f"{scratch}/log", "t.load",
                         shards=2, count=50, cycles=3, draw_key=9).cache()
    assert sent.count() == 300
    assert sent.groupBy("shard", "seq").agg(F.countDistinct("value").alias("v")).filter("v != 1").count() == 0
    assert spark.read.parquet(f"{scratch}/log").count() == 300


def test_decode_to_struct_then_flatten(spark):
    from flowlane.operators.decode import avro_decode, flatten_struct
    from tests.plain_codec import encode_record
    from tests.test_wire import GOLDEN

    df = spark.createDataFrame([(encode_record(GOLDEN),)], "value binary")
    row = flatten_struct(avro_decode(df)).first().asDict()
    assert row == GOLDEN
