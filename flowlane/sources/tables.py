"""Flow tables in a catalog: creation, file formats and the checkpoint tie.

The landed flow table is append-only and keyless. It is created once, with
its file format and location; later runs leave an existing table as it is.
A streaming table is tied to exactly one checkpoint, recorded as a table
property: a file sink started on a new checkpoint would skip the batch ids
already in the table's own log and silently lose data, so that is refused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.schema import flow_ddl_columns
from flowlane.session import path_exists

PARQUET = "parquet"
AVRO = "avro"

# Data source class of Spark's Avro files; the short name "avro" needs the
# external module registered, the class name works wherever it is on the classpath.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

CHECKPOINT_PROPERTY = "flowlane.checkpoint"
DEFAULT_CODEC = "zstd"


def file_source(fmt: str) -> str:
    """Spark data source name for a table format.

    Besides Parquet and Avro files this may be any table format whose
    connector and catalog the session has; it is passed on by its name.
    """
    return AVRO_SOURCE if fmt == AVRO else fmt


def is_plain_files(fmt: str) -> bool:
    """Whether tables of this format are folders of data files that Spark itself writes."""
    return fmt in (PARQUET, AVRO)


def writer_options(fmt: str, codec: str = DEFAULT_CODEC) -> dict[str, str]:
    """Writer options that actually set the file codec.

    Table properties alone are not honoured by the streaming file sink, so
    the codec is always passed as the writer's ``compression`` option.
    """
    if fmt == PARQUET:
        return {"compression": codec}
    if fmt != AVRO:
        return {}  # such a table's own properties or the job's write options say it
    # Spark's Avro writer names the zstd codec "zstandard".
    return {"compression": "zstandard" if codec == DEFAULT_CODEC else codec}


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def create_flow_table(
    spark: SparkSession,
    name: str,
    location: str,
    *,
    fmt: str = PARQUET,
    codec: str = DEFAULT_CODEC,
    partition_by: Sequence[str] = (),
    checkpoint: str | None = None,
    columns: str | None = None,
) -> bool:
    """Create the 17-column flow table (or one with other ``columns``) if missing; returns True when created.

    An existing table is left unchanged, whatever the arguments.
    """
    if "." in name:
        create_database(spark, name.rsplit(".", 1)[0])
    if spark.catalog.tableExists(name):
        return False
    opts = ", ".join(f"'{k}' '{v}'" for k, v in writer_options(fmt, codec).items())
    options = f"OPTIONS ({opts})" if opts else ""
    place = f"LOCATION '{location}'" if location else ""
    props = [f"'write.codec' = '{codec}'"]
    if checkpoint:
        props.append(f"'{CHECKPOINT_PROPERTY}' = '{checkpoint}'")
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
          {columns or flow_ddl_columns()}
        )
        USING {file_source(fmt)}
        {options}
        {parts}
        {place}
        TBLPROPERTIES ({', '.join(props)})
        """
    )
    return True


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    for r in rows:
        if r["key"] == key:
            return r["value"]
    return None


def claim_checkpoint(spark: SparkSession, name: str, checkpoint: str) -> None:
    """Tie ``name`` to ``checkpoint`` or fail if it belongs to another one.

    A table without a recorded checkpoint is claimed only while it is empty.
    """
    owner = table_property(spark, name, CHECKPOINT_PROPERTY)
    if owner == checkpoint:
        # A first batch that crashed leaves offsets, so only a lost checkpoint has none beside a filled table.
        if not path_exists(spark, f"{checkpoint}/offsets") and spark.table(name).limit(1).count() > 0:
            raise RuntimeError(f"table {name} holds rows but its checkpoint {checkpoint} is empty; a new start would skip batches")
        return
    if owner is not None:
        raise RuntimeError(
            f"table {name} is written by checkpoint {owner}; refusing to append from {checkpoint}, "
            "which would skip batches already in the table"
        )
    if spark.table(name).limit(1).count() > 0:
        raise RuntimeError(f"table {name} already holds rows and no checkpoint; refusing a new checkpoint")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{checkpoint}')")


def data_files(spark: SparkSession, location: str, fmt: str = PARQUET) -> DataFrame:
    """One row per data file under ``location``: path and size in bytes.

    Listing goes through the binaryFile source with its content pruned, so
    only file metadata is read. Spark's own bookkeeping (files starting with
    '_' or '.') is left out.
    """
    suffix = ".parquet" if fmt == PARQUET else ".avro"
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(location)
        .select("path", "length")
        .filter(~F.element_at(F.split("path", "/"), -1).rlike(r"^[_.]"))
    )


def rows_per_file(spark: SparkSession, location: str, fmt: str = PARQUET) -> DataFrame:
    """Row count of each data file under ``location``."""
    reader = spark.read.format(file_source(fmt)).option("recursiveFileLookup", "true")
    return reader.load(location).groupBy(F.col("_metadata.file_path").alias("path")).count()
