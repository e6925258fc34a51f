"""Land the messages that an ingest skipped.

An ingest that starts at the latest offsets, or is restarted there, leaves stretches
of its topics behind. The commits that it recorded show which. Their messages are
copied into a small log of their own, and an ordinary ingest of that log decodes and
appends them with its usual guarantees: as each position lands once, a backfill that
broke off can simply be run again. The ranges are recorded once their messages have
landed, and later backfills leave them out.

A table of plain files takes one stream only, so backfilled flows have a table of
their own, to be read together with the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators import coverage
from flowlane.session import path_exists
from flowlane.sources import log as msglog
from flowlane.streaming.ingest import IngestJob, run_ingest

RANGE_COLUMNS = ["topic", "partition", "start_offset", "end_offset"]


def backfilled_ranges(spark: SparkSession, job: IngestJob) -> DataFrame:
    """The offset ranges that earlier backfills with this job have landed."""
    path = f"{job.checkpoint.rstrip('/')}/backfilled"
    schema = "topic string, partition int, start_offset bigint, end_offset bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def backfill(spark: SparkSession, log: DataFrame, commits: DataFrame, job: IngestJob) -> DataFrame:
    """Land every message of ``log`` that no commit covers, below the last offset committed in its partition.

    ``job.source`` is the folder for the log of skipped messages. Returns the ranges
    that this run has landed: none if nothing was skipped since the last one.
    """
    known = coverage.committed_ranges(commits).unionByName(backfilled_ranges(spark, job))
    skipped = (
        coverage.coverage_runs(log, known).filter("landings = 0")
        .select("topic", "partition", F.col("first_offset").alias("start_offset"), (F.col("last_offset") + 1).alias("end_offset"))
        .checkpoint()
    )
    if skipped.isEmpty():
        return skipped
    msglog.write_log(coverage.messages_in(log, skipped), job.source)
    run_ingest(spark, job)
    skipped.coalesce(1).write.mode("append").parquet(f"{job.checkpoint.rstrip('/')}/backfilled")
    return skipped
