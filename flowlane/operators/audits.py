"""Audits of the raw message log.

Every audit counts each message position (topic, partition, offset) once,
however many exact copies of it the log holds. Where payloads are decoded,
decoding happens before the position dedupe, on the map side, so the
shuffle carries a small status instead of the payload bytes.

A topic partition can be hot (one exporter keys a tenth or more of all
messages to one partition). Dedupe shuffles on the full position, which
spreads a hot partition over all tasks; the per-partition rollups that
follow are partial aggregations, folded inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.functions.timeparse import MICROS_PER_MINUTE, parse_flow_time, utc_floor, utc_text
from flowlane.operators.decode import payload_status, with_decoded
from flowlane.schema import POSITION_COLUMNS
from flowlane.sources.log import distinct_positions


def offset_audit(log: DataFrame) -> DataFrame:
    """Per topic partition: messages, copied rows, offset range, missing offsets, time range."""
    per_position = log.groupBy(*POSITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts_min"), F.max("timestamp").alias("ts_max")
    )
    per_part = per_position.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("copied_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts_min").alias("first_timestamp"),
        F.max("ts_max").alias("last_timestamp"),
    )
    return per_part.select(
        "topic", "partition", "messages", "copied_rows", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "first_timestamp", "last_timestamp",
    )


def payload_multiplicity(log: DataFrame) -> DataFrame:
    """Non-null payloads sent at two or more positions of a topic, with their send count."""
    positions = distinct_positions(log.select(*POSITION_COLUMNS, "value", "timestamp").filter(F.col("value").isNotNull()))
    return (
        positions.groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") >= 2)
    )


def payload_size_profile(log: DataFrame) -> DataFrame:
    """Per topic: count, min, max, total and mean byte length of non-null payloads."""
    sized = log.filter(F.col("value").isNotNull()).select(*POSITION_COLUMNS, F.octet_length("value").alias("size"))
    positions = distinct_positions(sized)
    out = positions.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("size").cast("bigint").alias("min_bytes"),
        F.max("size").cast("bigint").alias("max_bytes"),
        F.sum("size").cast("bigint").alias("total_bytes"),
    )
    return out.withColumn("mean_bytes", F.col("total_bytes") / F.col("messages"))


def message_rate_per_minute(log: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic and UTC broker minute."""
    sized = log.select(
        *POSITION_COLUMNS, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")
    )
    positions = distinct_positions(sized)
    return positions.groupBy("topic", utc_floor(F.col("timestamp"), MICROS_PER_MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("bigint").alias("value_bytes")
    )


def malformed_message_report(log: DataFrame) -> DataFrame:
    """Per topic partition: positions with null, malformed, well-formed and trailing-byte payloads."""
    status = payload_status(log.select(*POSITION_COLUMNS, "value")).select(*POSITION_COLUMNS, "status", "trailing")
    positions = distinct_positions(status)

    def count_of(cond):
        return F.sum(cond.cast("bigint"))

    return positions.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        count_of(F.col("status") == "null_value").alias("null_values"),
        count_of(F.col("status") == "malformed").alias("malformed"),
        count_of(F.col("status") == "well_formed").alias("well_formed"),
        count_of((F.col("status") == "well_formed") & F.col("trailing")).alias("trailing"),
    )


def arrival_lag_report(log: DataFrame, lateness_seconds: float = 60.0) -> DataFrame:
    """Per topic: how late well-formed flows reach the broker after their end time."""
    decoded = with_decoded(log.select(*POSITION_COLUMNS, "timestamp", "value").filter(F.col("value").isNotNull()))
    ok = decoded.filter(~F.col("_malformed"))
    lag = F.unix_micros("timestamp") - F.unix_micros(parse_flow_time(F.col("timestamp_end")))
    slim = distinct_positions(ok.select(*POSITION_COLUMNS, lag.alias("lag_us")))
    limit_us = int(round(lateness_seconds * 1_000_000))

    def count_of(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("bigint"))

    return slim.groupBy("topic").agg(
        F.count(F.lit(1)).alias("decoded"),
        count_of(F.col("lag_us").isNull()).alias("unreadable"),
        count_of(F.col("lag_us") > limit_us).alias("late"),
        count_of(F.col("lag_us") < 0).alias("early"),
        F.max("lag_us").alias("max_lag_us"),
    )


def flow_timestamps(log: DataFrame, delay_seconds: float = 1.0) -> DataFrame:
    """Start, end and arrival text around each message's broker time, per position."""
    positions = distinct_positions(log.select(*POSITION_COLUMNS, "timestamp"))
    delay_us = int(round(delay_seconds * 1_000_000))
    us = F.unix_micros("timestamp")
    return positions.select(
        *POSITION_COLUMNS,
        utc_text(F.timestamp_micros(us - delay_us)).alias("timestamp_start"),
        utc_text(F.col("timestamp")).alias("timestamp_end"),
        utc_text(F.timestamp_micros(us + delay_us)).alias("timestamp_arrival"),
    )


def ingest_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition of the log: where the ingest continues, and what is still unread.

    ``waiting`` counts distinct offsets, as an offset range may have gaps. A
    partition that was never read has no ``next_offset`` and no ``lag``, and
    all its messages wait.
    """
    # One row per topic partition.
    read = commits.groupBy("topic", "partition").agg(F.max("end_offset").alias("next_offset"))
    unread = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    positions = log.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return (
        positions.join(F.broadcast(read), ["topic", "partition"], "left")
        .groupBy("topic", "partition", "next_offset")
        .agg(F.max("offset").alias("max_offset"), F.count(F.when(unread, 1)).alias("waiting"),
             F.min(F.when(unread, F.col("timestamp"))).alias("oldest_waiting"))
        .select("topic", "partition", "max_offset", "next_offset",
                F.when(F.col("next_offset").isNotNull(), F.greatest(F.col("max_offset") + 1 - F.col("next_offset"), F.lit(0))).alias("lag"),
                "waiting", "oldest_waiting")
    )
