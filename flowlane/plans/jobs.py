"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``flow_messages``, ``flow_records``, ``producer_runs``, ``address_ranges``,
``value_domains``) and returns a DataFrame. Jobs that land data (ingest,
publish, compaction) write under the cluster's shared checkpoint folder, in
a new run folder each time, and return what they landed as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators import audits, coverage, exporters, synth, upkeep
from flowlane.operators import decode as decode_ops
from flowlane.operators import flows as flow_reports
from flowlane.operators.decode import decode_messages
from flowlane.plans import load
from flowlane.schema import ENVELOPE_COLUMNS, FLOW_COLUMNS, FLOW_SCHEMA, POSITION_COLUMNS
from flowlane.session import path_exists, run_folder, unique_suffix
from flowlane.sources import log as msglog
from flowlane.sources import tables
from flowlane.streaming.backfill import backfill
from flowlane.streaming.ingest import (
    AVAILABLE_NOW,
    QUARANTINE,
    QUARANTINE_COLUMNS,
    IngestJob,
    ingest_once,
    run_ingest,
    start_ingest,
)
from flowlane.streaming.rollup import read_rollup, start_rollup

MAIN_TOPIC = "netflow.raw"
SMOKE_TOPIC = "netflow.raw.smoke"
LEGACY_TOPIC = "netflow.legacy"
ALL_TOPICS = (MAIN_TOPIC, SMOKE_TOPIC, LEGACY_TOPIC)
FLOW_DATABASE = "flows"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def messages_path(tables_dir: str) -> str:
    return table_path(tables_dir, "flow_messages")


# ------------------------------------------------------------ flow table


def protocol_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.protocol_totals(read_table(spark, tables_dir, "flow_records"))


def exporter_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.exporter_volume(read_table(spark, tables_dir, "flow_records"))


def flow_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.parse_flow_times(read_table(spark, tables_dir, "flow_records"))


def hourly_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.hourly_flow_counts(read_table(spark, tables_dir, "flow_records"))


def duplicate_flow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.duplicate_flow_rows(read_table(spark, tables_dir, "flow_records"))


def flow_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.flow_value_audit(read_table(spark, tables_dir, "flow_records"))


def flow_scope_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flow_reports.flow_scope_tagging(
        read_table(spark, tables_dir, "flow_records"), read_table(spark, tables_dir, "address_ranges")
    )


def exporter_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than 15 minutes in which an exporting device delivered no flows."""
    return exporters.exporter_silences(read_table(spark, tables_dir, "flow_records"))


def exporter_p95_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exporting device's peak and 95th percentile bit rate over five-minute intervals."""
    return exporters.exporter_p95_rate(read_table(spark, tables_dir, "flow_records"))


def network_traffic_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic between every two address ranges, with its busiest hour."""
    return exporters.network_traffic_matrix(read_table(spark, tables_dir, "flow_records"), read_table(spark, tables_dir, "address_ranges"))


# ------------------------------------------------------------ ingest


def ingest_job(spark: SparkSession, source: str, name: str, topics=MAIN_TOPIC, **kw) -> IngestJob:
    """An ingest into a new flow table and checkpoint under one run folder."""
    run = run_folder(spark, name)
    suffix = unique_suffix()
    kw.setdefault("trigger", AVAILABLE_NOW)
    return IngestJob(
        source=source,
        topics=topics,
        table=f"{FLOW_DATABASE}.{name}_{suffix}",
        location=f"{run}/table",
        checkpoint=f"{run}/checkpoint",
        **kw,
    )


def flow_ingest(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Stream one topic from its earliest message into a new flow table."""
    return ingest_once(spark, ingest_job(spark, messages_path(tables_dir), "flow_ingest", topic))


def ingest_protocol_totals(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Land one topic, read the table back and total traffic per protocol."""
    landed = ingest_once(spark, ingest_job(spark, messages_path(tables_dir), "ingest_totals", topic))
    return flow_reports.protocol_totals(landed)


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """One row per message position of a topic, envelope unchanged."""
    return msglog.topic_scan(spark, messages_path(tables_dir), topic)


def flow_ingest_timed(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC,
                      interval: str = "60 seconds") -> DataFrame:
    """Ingest on a processing-time trigger; stopped once every present message landed."""
    job = ingest_job(spark, messages_path(tables_dir), "flow_ingest_timed", topic, trigger=interval)
    return ingest_once(spark, job)


def flow_ingest_fanout(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC,
                       partition_by: tuple[str, ...] = ("ip_proto",)) -> DataFrame:
    """Ingest into a table partitioned by ``partition_by``, fan-out writes, no shuffle or sort."""
    job = ingest_job(spark, messages_path(tables_dir), "flow_ingest_fanout", topic,
                     partition_by=partition_by, distribution="none")
    return ingest_once(spark, job).select(*FLOW_COLUMNS)


def flow_ingest_no_shuffle(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC,
                           partition_by: tuple[str, ...] = (), distribution: str = "none") -> DataFrame:
    """Ingest with write distribution ``none`` (no shuffle) or ``clustered`` by partition values."""
    job = ingest_job(spark, messages_path(tables_dir), "flow_ingest_distribution", topic,
                     partition_by=partition_by, distribution=distribution)
    return ingest_once(spark, job).select(*FLOW_COLUMNS)


def flow_ingest_avro_files(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC,
                           fmt: str = tables.PARQUET) -> DataFrame:
    """Ingest into a table whose data files are ``fmt`` (parquet with zstd, or avro)."""
    job = ingest_job(spark, messages_path(tables_dir), "flow_ingest_files", topic, fmt=fmt)
    return ingest_once(spark, job)


def flow_ingest_quarantine(spark: SparkSession, tables_dir: str, topics=ALL_TOPICS) -> DataFrame:
    """Ingest topics that may hold malformed payloads; returns the quarantined messages."""
    job = ingest_job(spark, messages_path(tables_dir), "flow_ingest_quarantine", tuple(topics),
                     on_malformed=QUARANTINE)
    job.quarantine_table = f"{job.table}_quarantine"
    job.quarantine_location = f"{job.location}_quarantine"
    run_ingest(spark, job)
    return spark.read.table(job.quarantine_table).select(*QUARANTINE_COLUMNS)


def exporter_rollup_stream(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Stream a topic into the hourly traffic table per exporting device; returns the table once all is read."""
    run = run_folder(spark, "exporter_rollup")
    messages = msglog.topic_scan(spark, messages_path(tables_dir), topic, stream=True, dedupe=False).select(*POSITION_COLUMNS, "value")
    start_rollup(msglog.stream_distinct_positions(messages), f"{run}/table", f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_rollup(spark, f"{run}/table")


def ingest_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of each topic partition that the ingest never landed, or landed more than once."""
    log = msglog.read_log(spark, messages_path(tables_dir)).select(*POSITION_COLUMNS)
    return coverage.coverage_runs(log, coverage.committed_ranges(read_table(spark, tables_dir, "ingest_commits")))


def ingest_backfill(spark: SparkSession, tables_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Land the messages of a topic that earlier ingests skipped; returns them decoded, with their positions."""
    job = ingest_job(spark, f"{run_folder(spark, 'skipped')}/log", "ingest_backfill", topic)
    log = msglog.read_log(spark, messages_path(tables_dir)).filter(F.col("topic") == topic)
    backfill(spark, log, read_table(spark, tables_dir, "ingest_commits"), job)
    skipped = msglog.topic_scan(spark, job.source, topic) if path_exists(spark, job.source) else log.limit(0)
    return decode_messages(skipped.select(*POSITION_COLUMNS, "value"), POSITION_COLUMNS)


# ------------------------------------------------------------ message log


def decode_flow_messages(spark: SparkSession, tables_dir: str, topics=(MAIN_TOPIC,)) -> DataFrame:
    """Decoded flow fields of every message position of the chosen topics."""
    log = msglog.read_log(spark, messages_path(tables_dir)).filter(F.col("topic").isin(list(topics)))
    # Drop copies first: the one shuffle on the position carries the compact
    # payload rather than 17 decoded columns, and spreads the decoding over
    # all shuffle partitions.
    positions = msglog.distinct_positions(log.select(*POSITION_COLUMNS, "value"))
    return decode_messages(positions, POSITION_COLUMNS)


def malformed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = msglog.read_log(spark, messages_path(tables_dir)).select(*POSITION_COLUMNS, "value")
    return audits.malformed_message_report(log)


def offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.offset_audit(msglog.read_log(spark, messages_path(tables_dir)))


def payload_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.payload_multiplicity(msglog.read_log(spark, messages_path(tables_dir)))


def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.payload_size_profile(msglog.read_log(spark, messages_path(tables_dir)))


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.message_rate_per_minute(msglog.read_log(spark, messages_path(tables_dir)))


def arrival_lag_report(spark: SparkSession, tables_dir: str, lateness_seconds: float = 60.0) -> DataFrame:
    log = msglog.read_log(spark, messages_path(tables_dir)).select(*POSITION_COLUMNS, "timestamp", "value")
    return audits.arrival_lag_report(log, lateness_seconds)


def flow_timestamps(spark: SparkSession, tables_dir: str, delay_seconds: float = 1.0) -> DataFrame:
    return audits.flow_timestamps(msglog.read_log(spark, messages_path(tables_dir)), delay_seconds)


def replay_batches(spark: SparkSession, tables_dir: str, topic: str = SMOKE_TOPIC, cycles: int = 3) -> DataFrame:
    """Every message of ``topic`` (one per position) repeated ``cycles`` times; a stream without end for 0."""
    batch = msglog.topic_scan(spark, messages_path(tables_dir), topic).select(*POSITION_COLUMNS, "value")
    return synth.replay(batch, cycles).select(*POSITION_COLUMNS, "cycle", "value")


def topic_publish(spark: SparkSession, tables_dir: str, target_topic: str = "netflow.raw.copy",
                  partitions: int = 3, source_topic: str = SMOKE_TOPIC) -> DataFrame:
    """Publish the values of ``source_topic`` to ``target_topic`` of a new file log."""
    run = run_folder(spark, "topic_publish")
    values = msglog.topic_scan(spark, messages_path(tables_dir), source_topic).select("value")
    sent = msglog.topic_publish(values, f"{run}/log", target_topic, partitions=partitions,
                                existing=msglog.read_log(spark, messages_path(tables_dir)))
    return sent.select(*ENVELOPE_COLUMNS)


# ------------------------------------------------------------ flow records


def encode_flow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow row with its binary record (null when a field is null)."""
    return decode_ops.encode_records(read_table(spark, tables_dir, "flow_records"))


def encode_decode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without nulls, encoded and decoded back; equal to the input as a multiset."""
    flows = read_table(spark, tables_dir, "flow_records").dropna(how="any")
    encoded = decode_ops.encode_records(flows).select("value")
    return decode_messages(encoded)


def flow_table_compaction(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Copy the flow table into few files of at most ``rows_per_file`` rows at a new location."""
    run = run_folder(spark, "flow_table_compaction")
    return upkeep.compact(read_table(spark, tables_dir, "flow_records"), f"{run}/table", rows_per_file)


def flow_table_format_rewrite(spark: SparkSession, tables_dir: str, fmt: str = tables.AVRO) -> DataFrame:
    """Copy the flow table into a new table whose data files are ``fmt``."""
    run = run_folder(spark, "flow_table_format_rewrite")
    return upkeep.rewrite_format(read_table(spark, tables_dir, "flow_records"), f"{run}/table", fmt)


# ------------------------------------------------------------ synthetic load


def producer_run_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of each load request; rejected ones are written to a quarantine folder."""
    runs = read_table(spark, tables_dir, "producer_runs")
    run = run_folder(spark, "producer_run_validation")
    load.rejected_runs(runs).write.mode("errorifexists").parquet(f"{run}/rejected")
    return synth.validation_report(runs)


def flow_synth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth.flow_synth(
        read_table(spark, tables_dir, "producer_runs"),
        read_table(spark, tables_dir, "address_ranges"),
        read_table(spark, tables_dir, "value_domains"),
    )


def cidr_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth.cidr_expand(read_table(spark, tables_dir, "address_ranges"))


def address_sample(spark: SparkSession, tables_dir: str, n: int = 1_000_000, draw_key: int = 42) -> DataFrame:
    return synth.address_sample(spark, read_table(spark, tables_dir, "address_ranges"), n, draw_key)


def flow_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all valid finite load requests to a new file log beside the given one."""
    run = run_folder(spark, "flow_load")
    runs = read_table(spark, tables_dir, "producer_runs")
    load.rejected_runs(runs).write.mode("errorifexists").parquet(f"{run}/rejected")
    return load.flow_load(
        runs,
        read_table(spark, tables_dir, "address_ranges"),
        read_table(spark, tables_dir, "value_domains"),
        f"{run}/log",
        existing=msglog.read_log(spark, messages_path(tables_dir)),
    )


def flow_load_stream(spark: SparkSession, tables_dir: str, cycles: int = 3) -> DataFrame:
    """Serve endless load requests as a stream, stopped after ``cycles`` complete cycles."""
    run = run_folder(spark, "flow_load_stream")
    checkpoint = f"{run}/checkpoint"
    query = load.start_load_stream(
        spark,
        read_table(spark, tables_dir, "producer_runs"),
        read_table(spark, tables_dir, "address_ranges"),
        read_table(spark, tables_dir, "value_domains"),
        f"{run}/log",
        checkpoint,
        existing=msglog.read_log(spark, messages_path(tables_dir)),
        cycles=cycles,
    )
    load.stop_after(query, cycles)
    return load.cycle_messages(synth.replay(load.kept_batch(spark, checkpoint), cycles)).select(*load.LOAD_COLUMNS)


def endless_replay_ingest(spark: SparkSession, tables_dir: str, source_topic: str = SMOKE_TOPIC,
                          target_topic: str = "netflow.raw.soak", cycles: int = 3) -> DataFrame:
    """Soak test: replay a topic's messages while the ingest lands them; stopped after ``cycles`` complete cycles.

    The ingest then lands what is left in the log. Returns the flow table.
    """
    run = run_folder(spark, "endless_replay")
    values = msglog.topic_scan(spark, messages_path(tables_dir), source_topic).select(F.lit(target_topic).alias("topic"), "value")
    replay = load.start_replay(load.number_cycle(values.checkpoint(), None), f"{run}/log", f"{run}/checkpoint", cycles)
    landing = None
    try:
        # A stream learns the folders of its log when it starts, so there must be some.
        load.wait_for_cycles(replay, 1)
        job = ingest_job(spark, f"{run}/log", "endless_replay", target_topic, trigger="1 second")
        landing = start_ingest(spark, job)[0]
        load.stop_after(replay, cycles)
        landing.processAllAvailable()
    finally:
        for query in filter(None, (replay, landing)):
            query.stop()
    return spark.read.table(job.table)


def load_then_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid finite requests, then ingest exactly what was published."""
    run = run_folder(spark, "load_then_ingest")
    runs = read_table(spark, tables_dir, "producer_runs")
    sent = load.flow_load(
        runs,
        read_table(spark, tables_dir, "address_ranges"),
        read_table(spark, tables_dir, "value_domains"),
        f"{run}/log",
        existing=msglog.read_log(spark, messages_path(tables_dir)),
    )
    topics = [r["topic"] for r in sent.select("topic").distinct().collect()]
    if not topics:
        return spark.createDataFrame([], FLOW_SCHEMA)
    # The new log holds only the messages just published.
    job = ingest_job(spark, f"{run}/log", "load_then_ingest", tuple(topics))
    return ingest_once(spark, job)


def exporter_top_talkers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` destinations by bytes for every exporting device."""
    return flow_reports.exporter_top_talkers(read_table(spark, tables_dir, "flow_records"), k)


def ingest_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the ingest lags behind the message log, per topic partition."""
    log = msglog.read_log(spark, messages_path(tables_dir)).select("topic", "partition", "offset", "timestamp")
    return audits.ingest_lag(log, read_table(spark, tables_dir, "ingest_commits"))
