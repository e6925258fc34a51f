"""Reading input tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps that use it more than once don't compute it again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` with a number for each row, to tell rows apart whose ids are null or repeated.

    Gives the table, in which a row keeps its number, and the name of the new column, which ``df`` doesn't have.
    """
    column, taken = "_row", {c.lower() for c in df.columns}
    while column in taken:
        column += "_"
    return materialize(df.withColumn(column, F.monotonically_increasing_id()), name), column


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that what a task makes of one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def is_held_out(key: str) -> Column:
    """A fixed quarter of all ids, by the CRC-32 of the id as text, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
