"""The raw message log: a broker topic, or Parquet files with the same columns.

A message log row carries Spark's Kafka source columns (key, value, topic,
partition, offset, timestamp, timestampType). Where a broker and its
connector are installed the log is read with ``format("kafka")``; anywhere
else it is a directory (or a single file) of Parquet with those columns,
read by the ordinary file source as a batch or a stream.

A file log may hold exact copies of a row. A position (topic, partition,
offset) names one message, so readers keep one row per position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlane.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, POSITION_COLUMNS
from flowlane.sources.positions import first_readings

KAFKA = "kafka"
FILES = "files"

# Open files per write task when appending to a log in topic/partition folders.
LOG_WRITERS_PER_TASK = 128

# Largest per-task offset table broadcast when numbering messages.
MAX_BROADCAST_BASES = 1_000_000


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a log folder or a single file.

    The file stream source follows a folder (partition folders included) or
    a glob. A single file is turned into a glob matching exactly itself by
    bracketing its last character.
    """
    p = path.rstrip("/")
    files = spark.read.format("binaryFile").load(p).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(p.split(":", 1)[-1])
    if single and p[-1] not in "*?[]{}\\":
        p = f"{p[:-1]}[{p[-1]}]"
    return p


def _of_topics(log: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    """The envelope columns of some or all topics. No topic is null: an empty name reads so from a folder."""
    if topics is not None:
        names = [topics] if isinstance(topics, str) else list(topics)
        chosen = F.col("topic").isin(names)
        log = log.filter(chosen | F.col("topic").isNull() if "" in names else chosen)
    named = F.coalesce("topic", F.lit("")).alias("topic")
    return log.select(*[named if c == "topic" else c for c in ENVELOPE_COLUMNS])


def read_log(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Batch read of a file log with the envelope schema, flat or in topic/partition folders."""
    return _of_topics(spark.read.schema(ENVELOPE_SCHEMA).parquet(path), topics)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per message position of a batch log; exact copies collapse.

    Rows at one position of a log are exact copies, and every column the
    callers carry (payload, broker time, or values derived from them) is the
    same for all copies, so one row per position is a plain distinct. That
    is a hash aggregation; keeping an arbitrary row per position key
    instead (dropDuplicates) would carry the binary payload through first(),
    which Spark can only aggregate by sorting every row. The shuffle hashes
    the whole row, which spreads a busy topic partition over all tasks, and
    the partial aggregate drops copies before the shuffle.
    """
    return df.distinct()


def kafka_options(
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting: str = "latest",
    max_records: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Option map of Spark's Kafka source; connection and SASL options pass through."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting,
    }
    if max_records is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_records))
    opts.update(dict(extra or {}))
    return opts


def topic_scan(
    spark: SparkSession,
    source: str,
    topics: str | Iterable[str],
    *,
    stream: bool = False,
    source_format: str = FILES,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    dedupe: bool | None = None,
    copy_window: str | None = None,
) -> DataFrame:
    """Read the messages of one or more topics with the envelope columns unchanged.

    ``source`` is the broker's bootstrap servers for ``source_format="kafka"``
    or the path of a file log. ``options`` pass through to the reader (for
    Kafka: security protocol, SASL mechanism, JAAS config, ...). A file log
    is deduplicated on position unless ``dedupe=False``; a broker never holds
    two messages at one position, so Kafka reads are not.
    """
    options = dict(options or {})
    if source_format == KAFKA:
        reader = spark.readStream if stream else spark.read
        opts = kafka_options(source, topics, starting=options.pop("startingOffsets", "earliest"), extra=options)
        if not stream:
            opts.pop("maxOffsetsPerTrigger", None)
        return reader.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    if source_format != FILES:
        raise ValueError(f"unknown log format {source_format!r}")
    dedupe = True if dedupe is None else dedupe
    if not stream:
        df = read_log(spark, source, topics)
        return distinct_positions(df) if dedupe else df
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**options)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = _of_topics(reader.parquet(stream_path(spark, source)), topics)
    if dedupe:
        df = stream_distinct_positions(df, copy_window)
    return df


def stream_distinct_positions(df: DataFrame, copy_window: str | None = None) -> DataFrame:
    """Drop copies of a position from a stream, however late they arrive.

    The state keeps the runs of offsets read so far. Where copies are known to
    arrive soon after the message, ``copy_window`` bounds it: a position is
    forgotten once that much processing time has passed, and a later copy
    lands again.
    """
    if copy_window is None:
        return first_readings(df)
    return (
        df.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", copy_window)
        .dropDuplicatesWithinWatermark(POSITION_COLUMNS)
        .drop("_read_at")
    )


def partition_marks(log: DataFrame) -> DataFrame:
    """Highest offset per (topic, partition) of a batch log."""
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("mark"))


def number_messages(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Give each row of ``df`` a partition and the next free offsets there.

    ``df`` holds a ``topic`` column and the rows to send; ``partitions`` has
    one row per (topic, partition) that may receive messages, with ``mark``
    the highest offset already in it (null for an empty partition). Rows are
    spread round-robin over a topic's partitions within each task, and each
    (topic, partition) gets dense offsets above its mark.

    Offsets are made without a global sort: rows keep their task and place
    in it, a small table of per-task counts (tasks x partitions rows) turns
    into per-task bases by a running sum, and that table is joined back.
    ``df`` must be deterministic, as it is evaluated for the counts and for
    the rows; checkpoint it first if it is not.
    """
    slots = partitions.withColumn(
        "slot", F.row_number().over(Window.partitionBy("topic").orderBy("partition")) - 1
    ).withColumn("slots", F.count(F.lit(1)).over(Window.partitionBy("topic")))
    topic_sizes = slots.select("topic", "slots").distinct()
    mid = F.monotonically_increasing_id()
    rows = (
        df.withColumn("_mid", mid)
        .withColumn("_task", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        # Topic partition counts are tiny: one row per topic.
        .join(F.broadcast(topic_sizes), "topic")
        .withColumn("slot", F.pmod(F.col("_local") + F.col("_task"), F.col("slots")))
        .withColumn("_rank", F.floor(F.col("_local") / F.col("slots")).cast("bigint"))
    )
    counts = rows.groupBy("topic", "slot", "_task").agg(F.count(F.lit(1)).alias("_n"))
    bases = counts.withColumn(
        "_base",
        F.sum("_n").over(
            Window.partitionBy("topic", "slot").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("topic", "slot", "_task", F.coalesce("_base", F.lit(0)).alias("_base"))
    marks = slots.select("topic", "slot", "partition", F.coalesce("mark", F.lit(-1)).alias("_mark"))
    # bases has one row per (topic, partition, input task): far fewer than the
    # rows, but it grows with the task count, so it is broadcast only under a
    # checked size and joined by shuffle beyond it. marks has one row per
    # topic partition.
    # A checkpoint, since the offsets must not change once the messages are written.
    bases = bases.checkpoint()
    if bases.count() <= MAX_BROADCAST_BASES:
        bases = F.broadcast(bases)
    return (
        rows.join(bases, ["topic", "slot", "_task"])
        .join(F.broadcast(marks), ["topic", "slot"])
        .withColumn("offset", F.col("_mark") + 1 + F.col("_base") + F.col("_rank"))
        .drop("_mid", "_task", "_local", "slot", "slots", "_rank", "_base", "_mark")
    )


def topic_publish(
    values: DataFrame,
    target: str,
    topic: str | None = None,
    *,
    partitions: int = 3,
    existing: DataFrame | None = None,
    target_format: str = FILES,
    options: Mapping[str, str] | None = None,
    rows_per_file: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Append binary values to a topic as keyless messages.

    ``values`` has a ``value`` column (and a ``topic`` column when ``topic``
    is None). For a broker this is Spark's Kafka sink: the broker assigns
    partitions and offsets and the returned DataFrame is ``values``. For a
    file log, rows get a partition in 0..partitions-1 (or the partitions the
    topic already has in ``existing``), offsets above each partition's
    highest, key null, timestamp the publish time and timestampType 0. The
    rows are appended to ``target`` and returned. Existing files are never
    rewritten. Numbering reads ``values`` twice, so by default it is
    checkpointed first; pass ``materialize=False`` for an input that
    recomputes identically (a table scan), saving one full write.
    """
    if topic is not None:
        values = values.withColumn("topic", F.lit(topic))
    if target_format == KAFKA:
        opts = {"kafka.bootstrap.servers": target, **dict(options or {})}
        values.select("topic", "value").write.format("kafka").options(**opts).save()
        return values
    topics = values.select("topic").distinct()
    if existing is not None:
        marks = partition_marks(existing).join(topics, "topic", "left_semi")
        fresh = topics.join(marks.select("topic").distinct(), "topic", "left_anti")
    else:
        marks = None
        fresh = topics
    new_parts = fresh.select(
        "topic",
        F.explode(F.sequence(F.lit(0), F.lit(int(partitions) - 1))).alias("partition"),
        F.lit(None).cast("bigint").alias("mark"),
    )
    parts = new_parts if marks is None else marks.unionByName(new_parts)
    # Materialize what is sent once: numbering reads it twice, and the rows
    # returned must be exactly the rows written.
    # The marks are read before the write: afterwards the log has others.
    numbered = number_messages(values.checkpoint() if materialize else values, parts.checkpoint())
    sent_at = datetime.now(timezone.utc)
    out = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.col("partition").cast("int").alias("partition"),
        "offset",
        F.lit(sent_at).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *[c for c in numbered.columns if c not in ENVELOPE_COLUMNS],
    )
    write_log(out, target, rows_per_file)
    return out


def write_log(messages: DataFrame, path: str, rows_per_file: int | None = None) -> None:
    """Append messages to a file log in topic=/partition= folders, zstd Parquet.

    Folders per topic partition, as a broker keeps its logs, let a reader
    of one topic skip every other topic's files.
    """
    spark = messages.sparkSession
    writer = messages.select(*ENVELOPE_COLUMNS).write.mode("append").option("compression", "zstd")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    # A task holds rows of every partition of a topic (round-robin); give each
    # folder its own open file instead of sorting the task's rows by folder.
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(LOG_WRITERS_PER_TASK))
    try:
        writer.partitionBy("topic", "partition").parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
