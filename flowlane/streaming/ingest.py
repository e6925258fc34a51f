"""Streaming ingest: message log -> decode -> append to the flow table.

The job reads one or more topics as a stream, decodes each payload into the
17 flow fields and appends them to the flow table through Spark's file sink,
whose commit log together with the checkpoint makes each micro-batch land
exactly once across stops, restarts and lost executors. There is no wide
operator between source and sink except the optional position dedupe of a
file log and the optional clustering of rows by partition values.

Controls (all optional):

* ``starting``: ``"earliest"`` or ``"latest"``. For a file log, "latest" saves
  each partition's highest offset once, at first start, beside the
  checkpoint; later runs reuse those marks and land only what lies above.
* ``max_records``: cap on messages per micro-batch. Kafka honours it per
  offset; a file log is read in whole files, so the cap is turned into a
  file count from the log's rows per file.
* ``trigger``: a processing-time interval such as ``"60 seconds"``, or
  ``"available_now"`` to process what is there in as many batches as
  needed and stop.
* ``partition_by``: columns whose values each get a folder of their own. Plain files are
  partitioned by a column ``<name>_key`` made from the value, since an empty text would
  come back from a folder name as null; filter on it to read few folders.
* ``partition_by`` with ``distribution`` ``"none"`` (fan-out: each task
  writes straight into the partitions it meets) or ``"clustered"`` (rows
  of equal partition values are shuffled to the same write task first).
* ``fmt``: ``"parquet"`` (zstd) or ``"avro"`` data files, or the name of a catalog
  table format that the session has a connector for, fixed at table creation.
  ``write_options`` go to the stream writer as they are; an empty ``location``
  leaves the place of such a table to its catalog.
* ``on_malformed``: ``"fail"`` stops the job at the first malformed payload;
  ``"quarantine"`` lands the rest and writes malformed messages, with their
  positions, to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlane.operators.decode import FAIL, FLAG, decode_messages
from flowlane.schema import FLOW_COLUMNS, POSITION_COLUMNS, flow_ddl_columns
from flowlane.session import is_mounted, path_exists, setting
from flowlane.sources import log as msglog
from flowlane.sources import tables

AVAILABLE_NOW = "available_now"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]

# Write tasks that share one combination of partition values in clustered mode.
TASKS_PER_VALUE = 16

# Messages of a capped micro-batch that are worth a task of their own after a shuffle.
CAPPED_ROWS_PER_TASK = 50_000

# How a stream writes the files of its checkpoint and of its table's log of files.
PROGRESS_FILES = "spark.sql.streaming.checkpointFileManagerClass"
MOUNTED_DISK_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass
class IngestJob:
    """Everything one ingest run needs; see the module docstring for controls."""

    source: str
    topics: str | Sequence[str]
    table: str
    location: str
    checkpoint: str
    source_format: str = msglog.FILES
    source_options: dict[str, str] = field(default_factory=dict)
    starting: str = "earliest"
    max_records: int | None = None
    log_rows_per_file: int | None = None
    trigger: str = "60 seconds"
    fmt: str = tables.PARQUET
    codec: str = tables.DEFAULT_CODEC
    write_options: dict[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    distribution: str = "none"
    # Files that a fan-out task keeps open, one for each folder; past it Spark sorts the task's rows.
    fanout_writers: int = 1000
    on_malformed: str = FAIL
    quarantine_table: str | None = None
    quarantine_location: str | None = None
    dedupe_positions: bool | None = None


def _has_commits(spark: SparkSession, checkpoint: str) -> bool:
    return path_exists(spark, f"{checkpoint.rstrip('/')}/flows/commits")


def start_marks(spark: SparkSession, job: IngestJob) -> DataFrame:
    """The (topic, partition, mark) table of a start at latest, saved once.

    The marks are computed from the log at the first start and stored
    beside the checkpoint; every restart reads them back, so a restart
    follows its checkpoint rather than the log's current end.
    """
    path = f"{job.checkpoint.rstrip('/')}/start_marks"
    if not path_exists(spark, path):
        if _has_commits(spark, job.checkpoint):
            raise RuntimeError(f"checkpoint {job.checkpoint} has progress but no start marks")
        marks = msglog.partition_marks(msglog.read_log(spark, job.source, job.topics))
        marks.coalesce(1).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _messages(spark: SparkSession, job: IngestJob) -> DataFrame:
    options = dict(job.source_options)
    max_files = None
    if job.max_records is not None:
        if job.source_format == msglog.KAFKA:
            options["maxOffsetsPerTrigger"] = str(int(job.max_records))
        else:
            if not job.log_rows_per_file:
                raise ValueError("a capped file-log read needs the log's rows per file")
            max_files = int(job.max_records) // int(job.log_rows_per_file)
            if max_files < 1:
                raise ValueError("the cap is below one log file; write the log in smaller files")
    if job.source_format == msglog.KAFKA:
        options["startingOffsets"] = job.starting
    stream = msglog.topic_scan(
        spark,
        job.source,
        job.topics,
        stream=True,
        source_format=job.source_format,
        options=options,
        max_files_per_trigger=max_files,
        dedupe=False,
    )
    if job.starting == "latest" and job.source_format == msglog.FILES:
        marks = start_marks(spark, job)
        # One row per topic partition: a proven small broadcast side.
        stream = (
            stream.join(F.broadcast(marks), ["topic", "partition"], "left")
            .filter(F.col("mark").isNull() | (F.col("offset") > F.col("mark")))
            .drop("mark")
        )
    elif job.starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    stream = stream.select(*(QUARANTINE_COLUMNS if job.on_malformed == QUARANTINE else [*POSITION_COLUMNS, "value"]))
    if job.source_format == msglog.FILES and job.dedupe_positions is not False:
        stream = msglog.stream_distinct_positions(stream)
    return stream


def _trigger(writer, trigger: str):
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def sink_options(job: IngestJob, location: str, checkpoint: str) -> dict[str, str]:
    """Options of the stream writer. Only plain files take a path; a catalog table knows its own."""
    path = {"path": location} if tables.is_plain_files(job.fmt) else {}
    return tables.writer_options(job.fmt, job.codec) | path | job.write_options | {"checkpointLocation": checkpoint}


def _sink(spark: SparkSession, df: DataFrame, job: IngestJob, table: str, location: str,
          checkpoint: str, partition_by: Sequence[str]) -> StreamingQuery:
    writer = (
        df.writeStream.format(tables.file_source(job.fmt))
        .outputMode("append")
        .options(**sink_options(job, location, checkpoint))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, job.trigger).toTable(table)


def folder_columns(job: IngestJob) -> dict[str, Column]:
    """The columns that the table is partitioned by, made from the values of ``partition_by``."""
    if not tables.is_plain_files(job.fmt):
        return {c: F.col(c) for c in job.partition_by}
    return {f"{c}_key": F.concat(F.lit("="), F.col(c).cast("string")) for c in job.partition_by}


def prepare_tables(spark: SparkSession, job: IngestJob) -> None:
    """Create database, flow table and quarantine if missing and tie each table to its checkpoint."""
    checkpoint = job.checkpoint.rstrip("/")
    folders = folder_columns(job)
    columns = ", ".join([flow_ddl_columns(), *[f"{c} STRING" for c in folders if c not in FLOW_COLUMNS]])
    tables.create_flow_table(
        spark, job.table, job.location, fmt=job.fmt, codec=job.codec,
        partition_by=list(folders), checkpoint=f"{checkpoint}/flows", columns=columns,
    )
    tables.claim_checkpoint(spark, job.table, f"{checkpoint}/flows")
    if job.on_malformed == QUARANTINE:
        if not job.quarantine_table or not job.quarantine_location:
            raise ValueError("quarantine needs quarantine_table and quarantine_location")
        tables.create_flow_table(
            spark, job.quarantine_table, job.quarantine_location, checkpoint=f"{checkpoint}/quarantine",
            columns="topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
        )
        tables.claim_checkpoint(spark, job.quarantine_table, f"{checkpoint}/quarantine")


def shuffle_partitions(spark: SparkSession, job: IngestJob) -> int:
    """Partitions of the stream's shuffle and state: the session's, or fewer if capped micro-batches are small.

    Every micro-batch starts a task and commits state for each of them, so with many
    partitions a small one takes far longer than its messages need.
    """
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return usual if job.max_records is None else min(usual, -(-int(job.max_records) // CAPPED_ROWS_PER_TASK))


def progress_files(spark: SparkSession, job: IngestJob) -> AbstractContextManager[None]:
    """Write a stream's progress in the quickest way that is as safe as Spark's usual one.

    Each micro-batch writes several small files of progress. On a mounted disk the usual way
    starts a few processes to rename each of them, which takes a good part of a small
    micro-batch's time; elsewhere, and where the session names a way, nothing changes.
    """
    mounted = all(is_mounted(spark, p) for p in (job.checkpoint, job.location))
    if not mounted or spark.conf.get(PROGRESS_FILES, None):
        return nullcontext()
    return setting(spark, PROGRESS_FILES, MOUNTED_DISK_FILES)


def start_ingest(spark: SparkSession, job: IngestJob) -> list[StreamingQuery]:
    """Start the ingest; returns the running queries (one, or two with a quarantine)."""
    if job.distribution not in ("none", "clustered"):
        raise ValueError("distribution must be 'none' or 'clustered'")
    prepare_tables(spark, job)
    messages = _messages(spark, job)
    queries = []
    if job.on_malformed == QUARANTINE:
        decoded = decode_messages(messages, ["topic", "partition", "offset", "timestamp", "value"], on_malformed=FLAG)
        flows = decoded.filter(~F.col("malformed")).select(*FLOW_COLUMNS)
        bad = decoded.filter(F.col("malformed")).select(*QUARANTINE_COLUMNS)
    else:
        flows = decode_messages(messages, on_malformed=job.on_malformed)
        bad = None
    if job.partition_by and job.distribution == "clustered":
        # Several write tasks for each value, so that a frequent one isn't written by a single task.
        flows = flows.repartition(*job.partition_by, F.pmod(F.xxhash64(*FLOW_COLUMNS), F.lit(TASKS_PER_VALUE)))
    folders = folder_columns(job)
    writers = job.fanout_writers if folders and job.distribution == "none" else 0
    # A stream keeps the settings it started with.
    with progress_files(spark, job), setting(spark, "spark.sql.shuffle.partitions", str(shuffle_partitions(spark, job))):
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(writers)):
            queries.append(
                _sink(spark, flows.withColumns(folders), job, job.table, job.location, f"{job.checkpoint.rstrip('/')}/flows", list(folders))
            )
        if bad is not None:
            q_ckpt = f"{job.checkpoint.rstrip('/')}/quarantine"
            qjob = IngestJob(**{**job.__dict__, "fmt": tables.PARQUET, "write_options": {}})
            queries.append(_sink(spark, bad, qjob, job.quarantine_table, job.quarantine_location, q_ckpt, ()))
    return queries


def run_ingest(spark: SparkSession, job: IngestJob) -> list[StreamingQuery]:
    """Run the ingest until everything present in the log has landed, then stop.

    With ``trigger="available_now"`` the queries end by themselves; with a
    processing-time trigger they run on their cadence until all available
    messages are processed and are then stopped.
    """
    if job.trigger != AVAILABLE_NOW and job.source_format != msglog.FILES:
        raise ValueError("a bounded run of a broker topic uses trigger='available_now'")
    # The file source reads the setting in the stream's own thread, after the start.
    with progress_files(spark, job):
        queries = start_ingest(spark, job)
        try:
            for q in queries:
                if job.trigger == AVAILABLE_NOW:
                    q.awaitTermination()
                else:
                    q.processAllAvailable()
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
        finally:
            for q in queries:
                if q.isActive:
                    q.stop()
    return queries


def ingest_once(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Run the ingest to the end of the log and read the flow table back."""
    run_ingest(spark, job)
    return spark.read.table(job.table)
