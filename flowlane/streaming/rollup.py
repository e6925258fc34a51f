"""Hourly traffic per exporting device, kept current while messages stream in.

Each micro-batch appends what it adds to the hours that it touches, so a late flow
corrects its hour however old that is, and nothing already written is changed. An
hour's traffic is the sum of its additions. A batch that is repeated after a failure
appends the same rows again, which count once, as a batch adds only one row to an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlane.functions.timeparse import MICROS_PER_HOUR, parse_flow_time, utc_floor
from flowlane.operators.decode import decode_messages

KEYS = ["peer_ip_src", "hour"]
SUMS = ["messages", "flows", "packets", "bytes"]


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """Messages and traffic per device and UTC hour of the flows' end; unreadable times form a null hour."""
    hour = utc_floor(parse_flow_time(F.col("timestamp_end")), MICROS_PER_HOUR)
    return flows.groupBy("peer_ip_src", hour.alias("hour")).agg(F.count("*").alias("messages"), *[F.sum(c).alias(c) for c in SUMS[1:]])


def start_rollup(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add a stream of messages, each read once, to the rollup in the folder ``table``."""

    def add(batch: DataFrame, number: int) -> None:
        hourly_traffic(decode_messages(batch)).withColumn("batch", F.lit(number)).write.mode("append").parquet(table)

    told = messages.filter(F.col("value").isNotNull()).select("value")
    return told.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The hourly traffic as it stands."""
    return spark.read.parquet(table).dropDuplicates([*KEYS, "batch"]).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
