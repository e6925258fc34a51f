"""Decoding message payloads into typed flow columns.

Works the same on batch and streaming DataFrames: the decoder is one
Arrow-batched UDF over the value column, evaluated once per row; everything
around it stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlane.functions.wire import decode_struct, encode_flow, native_avro_available, native_decode_struct
from flowlane.schema import FLOW_COLUMNS, FLOW_FIELDS, STRING_COLUMNS

FAIL = "fail"
FLAG = "flag"


def with_decoded(df: DataFrame, column: str = "value", fail_malformed: bool = False) -> DataFrame:
    """Add the 17 flow fields plus ``_malformed`` and ``_trailing_bytes``.

    ``_malformed`` is null for a null value, true when the record cannot be
    read whole, false otherwise. All other columns are kept. The decoder
    runs once per row; the malformed flag is its own column so the UTF-8
    checks behind it are computed once, not once per field. With
    ``fail_malformed`` every field raises on a malformed row, so the check
    holds whichever fields a consumer keeps.
    """
    raw = F.col("_raw_record")
    staged = df.withColumn("_raw_record", decode_struct(F.col(column)))
    utf8_ok = F.lit(True)
    for name in STRING_COLUMNS:
        utf8_ok = utf8_ok & F.coalesce(F.is_valid_utf8(raw[name].cast("string")), F.lit(True))
    staged = staged.withColumn("_malformed", raw["malformed"] | ~utf8_ok)
    bad = F.coalesce(F.col("_malformed"), F.lit(False))
    if fail_malformed:
        where = F.lit("")
        if {"topic", "partition", "offset"} <= set(df.columns):
            where = F.concat(F.lit(" at "), F.concat_ws("/", "topic", F.col("partition").cast("string"),
                                                        F.col("offset").cast("string")))
        bad_value = F.raise_error(F.concat(F.lit("malformed flow payload"), where))
    else:
        bad_value = F.lit(None)
    fields = []
    for name, kind in FLOW_FIELDS:
        c = raw[name].cast("string") if kind == "string" else raw[name]
        fields.append(F.when(bad, bad_value.cast("string" if kind == "string" else "bigint")).otherwise(c).alias(name))
    return staged.select(
        *df.columns,
        *fields,
        F.col("_malformed"),
        F.when(~bad, raw["trailing_bytes"]).alias("_trailing_bytes"),
    )


def decode_messages(
    df: DataFrame,
    keep: Sequence[str] = (),
    *,
    column: str = "value",
    on_malformed: str = FAIL,
    native: bool = True,
) -> DataFrame:
    """Decode ``column`` into the 17 flow fields, keeping the ``keep`` columns first.

    Where Spark's own Avro module is loaded, the failing mode decodes with
    the JVM-side from_avro (no Python round trip); otherwise with the
    Arrow-batched decoder. Both reject a record that cannot be read whole or
    holds invalid UTF-8, and ignore bytes after a complete record.

    With ``on_malformed="fail"`` a malformed payload fails the query (the
    error names its position when topic, partition and offset are present).
    With ``"flag"`` the boolean ``malformed`` column is added instead and
    malformed rows have null fields.
    """
    if on_malformed == FAIL:
        if native and native_avro_available(df.sparkSession):
            return _native_decode(df, keep, column)
        return with_decoded(df, column, fail_malformed=True).select(*keep, *FLOW_COLUMNS)
    if on_malformed == FLAG:
        decoded = with_decoded(df, column)
        return decoded.select(*keep, *FLOW_COLUMNS, F.coalesce("_malformed", F.lit(False)).alias("malformed"))
    raise ValueError(f"on_malformed must be 'fail' or 'flag', not {on_malformed!r}")


def _native_decode(df: DataFrame, keep: Sequence[str], column: str) -> DataFrame:
    staged = df.withColumn("_record", native_decode_struct(F.col(column)))
    utf8_ok = F.lit(True)
    for name in STRING_COLUMNS:
        utf8_ok = utf8_ok & F.coalesce(F.is_valid_utf8(F.col("_record")[name]), F.lit(True))
    staged = staged.withColumn("_utf8_ok", utf8_ok)
    bad = F.raise_error(F.lit("malformed flow payload: invalid UTF-8"))
    fields = [
        F.when(~F.col("_utf8_ok"), bad.cast("string" if kind == "string" else "bigint"))
        .otherwise(F.col("_record")[name]).alias(name)
        for name, kind in FLOW_FIELDS
    ]
    return staged.select(*keep, *fields)


def payload_status(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``status`` (null_value, malformed, well_formed) and ``trailing`` per row."""
    decoded = with_decoded(df, column)
    status = (
        F.when(F.col(column).isNull(), F.lit("null_value"))
        .when(F.col("_malformed"), F.lit("malformed"))
        .otherwise(F.lit("well_formed"))
    )
    trailing = F.coalesce(F.col("_trailing_bytes") > 0, F.lit(False))
    return decoded.withColumn("status", status).withColumn("trailing", trailing)


def avro_decode(df: DataFrame, column: str = "value", alias: str = "data") -> DataFrame:
    """Replace the binary ``column`` by the struct ``alias`` of its 17 flow fields.

    Works on tables and streams alike; a malformed record fails the query.
    """
    decoded = decode_messages(df.select(column), on_malformed=FAIL, column=column)
    return decoded.select(F.struct(*FLOW_COLUMNS).alias(alias))


def flatten_struct(df: DataFrame, column: str = "data") -> DataFrame:
    """Promote a struct column's fields to columns, in order, dropping everything else."""
    return df.select(f"{column}.*")


def encode_records(df: DataFrame, column: str = "value") -> DataFrame:
    """Add the binary record of each row's 17 flow columns as ``column``."""
    return df.withColumn(column, encode_flow())
