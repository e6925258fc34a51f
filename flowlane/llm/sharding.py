"""Dealing records to shards by weighted rendezvous hashing.

Every (record key, shard) pair has a hashed score, and the record goes to the
shard with the highest one. The key and the list of shards alone decide, so a
new shard takes records only into itself and moves none between the others.

Records of a shard are numbered without gaps. To keep a shard from being
numbered in one task, each shard is cut into buckets by a hash of the row's
content; rows are numbered within their bucket and shifted by the sizes of the
buckets before it. A null key is hashed like any other value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.llm.staging import materialize

BUCKETS_PER_SHARD = 1024


def shard_score(key: Column, shard: int, weight: float = 1.0) -> Column:
    """-weight / ln(u), with u in (0, 1) hashed from the key and the shard's number; higher wins."""
    hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
    return F.lit(-weight) / F.log((hashed + 0.5) / F.lit(2.0**53))


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that ``key`` belongs to; ties go to the highest number."""
    if not weights or min(weights) <= 0 or not all(map(math.isfinite, weights)):
        raise ValueError("every shard needs a positive weight")
    best = F.array_max(F.array(*[F.struct(shard_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]))
    return best["shard"]


def number_within_shards(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each shard, by hash bucket and then by ``order``."""
    bucketed = materialize(rows.withColumn("bucket__", F.pmod(F.xxhash64(*order), F.lit(BUCKETS_PER_SHARD)).cast("int")), "sharded")
    # One row for each bucket of each shard, whatever the number of records.
    sizes = bucketed.groupBy(shard, "bucket__").agg(F.count("*").alias("n__"))
    before = Window.partitionBy(shard).orderBy("bucket__").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "bucket__", F.coalesce(F.sum("n__").over(before), F.lit(0)).alias("start__"))
    within = Window.partitionBy(shard, "bucket__").orderBy(*order)
    return (
        bucketed.withColumn("row__", F.row_number().over(within))
        .join(F.broadcast(starts), [shard, "bucket__"])
        .withColumn(slot, F.col("start__") + F.col("row__") - 1)
        .drop("bucket__", "row__", "start__")
    )


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's size, text checksum, shard, place in it, and shard if there were one more."""
    value = F.coalesce(F.col(text), F.lit(""))
    dealt = docs.select(
        F.col(key).alias(key),
        (F.octet_length(value) + F.lit(16)).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), [1.0] * shards).alias("shard"),
    ).withColumn("grown_shard", rendezvous_shard(F.col(key), [1.0] * (shards + 1)))
    return number_within_shards(dealt, "shard", [key, "text_crc32", "size"]).select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
