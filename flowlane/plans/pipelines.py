"""The two end-to-end pipelines: topic to table, and synthetic load to topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlane.operators import synth
from flowlane.plans import load
from flowlane.streaming.ingest import IngestJob, start_ingest


def configure_catalog(spark: SparkSession, catalog: str, settings: Mapping[str, str]) -> None:
    """Register a catalog plug-in by name, e.g. a snapshot table catalog over a warehouse.

    ``settings`` are the catalog's own keys (``""`` for the implementation
    class, ``"warehouse"``, ``"io-impl"``, ...), set as ``spark.sql.catalog.<name>[.<key>]``.
    """
    for key, value in settings.items():
        spark.conf.set(f"spark.sql.catalog.{catalog}" + (f".{key}" if key else ""), value)


def ingest_pipeline(
    spark: SparkSession,
    source: str,
    topics: str | Sequence[str],
    table: str,
    location: str,
    checkpoint: str,
    **controls,
) -> list[StreamingQuery]:
    """Topic to table: create the database and table if missing, then start the ingest.

    ``controls`` are the IngestJob fields (source_format, source_options,
    starting, max_records, trigger, fmt, partition_by, distribution,
    on_malformed, ...). Returns the running queries.
    """
    job = IngestJob(source=source, topics=topics, table=table, location=location, checkpoint=checkpoint, **controls)
    return start_ingest(spark, job)


def load_pipeline(
    spark: SparkSession,
    ranges: DataFrame,
    domains: DataFrame,
    log_path: str,
    topic: str,
    shards: int = 100,
    count: int = 100_000,
    cycles: int = 1_000,
    draw_key: int = 0,
    existing: DataFrame | None = None,
    partitions: int = load.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Synthetic load to a topic: each shard draws ``count`` flows, encodes them
    once, and sends the encoded batch ``cycles`` times.

    The encoded batch (shards x count rows) is checkpointed; only the replay
    multiplies it. Returns the sent messages with shard, client_id, cycle, seq.
    """
    one_cycle = synth.sharded_load(spark, ranges, domains, shards, count, 1, draw_key)
    encoded = synth.encode_batch(one_cycle.drop("cycle")).withColumn("topic", F.lit(topic)).checkpoint()
    sent = load.cycle_messages(synth.replay(load.number_cycle(encoded, existing, partitions), cycles))
    load.append_messages(sent, log_path)
    return sent.select("shard", "client_id", "cycle", "seq", "topic", "partition", "offset", "key", "value")

