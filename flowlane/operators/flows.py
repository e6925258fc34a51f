"""Reports over the landed flow table.

The flow table is kept exactly as ingest wrote it: repeated rows, all-null
rows, odd counters and free-form text stay. These reports read it as it is:
text compares exactly (case and spaces matter), nulls form their own group,
and sums ignore nulls.

Skew: one exporter can send a large share of all flows. Every aggregate here
is algebraic (count, sum, min, max), so Spark's partial aggregation folds a
hot key inside each map task before the shuffle and the hot group never
reaches one task as raw rows. The one distinct count (destinations per
exporter) is split into two aggregations, the first keyed on (exporter,
destination), so the hot exporter's rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.functions.timeparse import MICROS_PER_HOUR, parse_flow_time, utc_floor
from flowlane.operators.ranges import tag_addresses
from flowlane.schema import FLOW_COLUMNS, TIME_COLUMNS


def _traffic(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("flows").alias("flows"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
    )


def protocol_totals(flows: DataFrame) -> DataFrame:
    """Rows and summed flows, packets and bytes per exact ip_proto text (null included)."""
    return _traffic(flows, "ip_proto").select("ip_proto", "rows", "flows", "packets", "bytes")


def exporter_volume(flows: DataFrame) -> DataFrame:
    """Traffic per exporting device (peer_ip_src) and its count of distinct destinations."""
    per_dst = flows.groupBy("peer_ip_src", "ip_dst").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("flows").alias("flows"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
    )
    return per_dst.groupBy("peer_ip_src").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("flows").alias("flows"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.count("ip_dst").alias("distinct_dst"),
    )


def parse_flow_times(flows: DataFrame) -> DataFrame:
    """The flow table with its three time texts as TIMESTAMP columns (null when unreadable)."""
    return flows.select(*[parse_flow_time(F.col(c)).alias(c) if c in TIME_COLUMNS else F.col(c) for c in FLOW_COLUMNS])


def hourly_flow_counts(flows: DataFrame) -> DataFrame:
    """Rows and traffic per UTC hour of flow end time; unreadable times form a null hour."""
    hour = utc_floor(parse_flow_time(F.col("timestamp_end")), MICROS_PER_HOUR)
    return _traffic(flows.withColumn("hour", hour), "hour").select("hour", "rows", "flows", "packets", "bytes")


def duplicate_flow_rows(flows: DataFrame) -> DataFrame:
    """Groups of equal rows (all 17 columns, null equal to null) with two or more members."""
    return (
        flows.groupBy(*FLOW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def flow_value_audit(flows: DataFrame) -> DataFrame:
    """One row counting odd but legal values that ingest keeps unchanged."""
    nulls = sum(F.col(c).isNull().cast("int") for c in FLOW_COLUMNS)
    n = len(FLOW_COLUMNS)
    counters = ["packets", "flows", "bytes", "tcp_flags", "port_src", "port_dst"]
    negative = F.lit(False)
    for c in counters:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    proto = F.col("ip_proto")
    icmp_ports = (F.lower(proto) == "icmp") & (
        F.coalesce(F.col("port_src") != 0, F.lit(False)) | F.coalesce(F.col("port_dst") != 0, F.lit(False))
    )
    unreadable = F.lit(False)
    for c in TIME_COLUMNS:
        unreadable = unreadable | (F.col(c).isNotNull() & parse_flow_time(F.col(c)).isNull())

    def count_if(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("bigint"))

    return flows.withColumn("_nulls", nulls).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("_nulls") == n).alias("all_null"),
        count_if((F.col("_nulls") > 0) & (F.col("_nulls") < n)).alias("some_null"),
        count_if(F.col("bytes") < F.col("packets")).alias("bytes_below_packets"),
        count_if(negative).alias("negative"),
        count_if(icmp_ports).alias("icmp_ports"),
        count_if(proto.isNotNull() & ~proto.isin("tcp", "udp", "icmp")).alias("odd_proto"),
        count_if(unreadable).alias("unreadable_time"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "rows", "all_null", "some_null", "bytes_below_packets", "negative", "icmp_ports", "odd_proto", "unreadable_time"]])


def flow_scope_tagging(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each flow with the position and scope of the ranges holding ip_src and ip_dst."""
    tagged = tag_addresses(flows, ranges, {"ip_src": "src", "ip_dst": "dst"})
    return tagged.select(*FLOW_COLUMNS, "src_position", "src_scope", "dst_position", "dst_scope")


# Sub-groups an exporter's destinations are ranked in before the final ranking.
TOP_K_SALTS = 64


def exporter_top_talkers(flows: DataFrame, k: int = 5) -> DataFrame:
    """Per exporting device, its ``k`` destinations with the most bytes.

    Traffic is first summed per (exporter, destination), a partial
    aggregation that folds a hot exporter's rows inside each map task. The
    sums are ranked in two steps: within sub-groups of an exporter's
    destinations (hash of the destination modulo TOP_K_SALTS), keeping ``k``
    each, then across the survivors, so no task ever sorts all destinations
    of one exporter. Ties on bytes go to the lower destination text; null
    destinations are ranked like any other value and null byte sums come last.
    """
    from pyspark.sql import Window

    per_dst = flows.groupBy("peer_ip_src", "ip_dst").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes")
    )
    order = [F.col("bytes").desc_nulls_last(), F.col("ip_dst").asc_nulls_last()]
    salted = per_dst.withColumn("_salt", F.pmod(F.xxhash64("ip_dst"), F.lit(TOP_K_SALTS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("peer_ip_src", "_salt").orderBy(*order)))
    ranked = local.filter(F.col("_r") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("peer_ip_src").orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).select(
        "peer_ip_src", F.col("rank").cast("int").alias("rank"), "ip_dst", "rows", "bytes"
    )
