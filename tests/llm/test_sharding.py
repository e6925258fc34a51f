"""Rendezvous sharding: balance, minimal movement and numbering. All rows are made up for the tests."""

import zlib

import pytest
from pyspark.sql import functions as F

from flowlane.llm.sharding import rendezvous_shard, shard_documents


def test_numbering_sizes_and_growth(spark):
    rows = [(i, "text é" * (i % 7)) for i in range(3000)] + [(None, None), (None, None), (5000, "")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    slots = {}
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 20 < sum(r.grown_shard == 40 for r in got) < 150


def test_weights_set_the_shares(spark):
    shards = spark.range(20_000).select(rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).groupBy("s").count()
    share = dict(map(tuple, shards.collect()))
    assert abs(share[1] / 20_000 - 0.75) < 0.02
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [1.0, 0.0])


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 3).collect() == []
