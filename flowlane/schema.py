"""The flow record, defined once.

The wire record, the table schema and the DDL are all derived from
``FLOW_FIELDS`` so they cannot drift apart.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The flow record: field names and wire types, in wire order.
FLOW_FIELDS: list[tuple[str, str]] = [
    ("event_type", "string"),
    ("peer_ip_src", "string"),
    ("ip_src", "string"),
    ("ip_dst", "string"),
    ("port_src", "long"),
    ("port_dst", "long"),
    ("tcp_flags", "long"),
    ("ip_proto", "string"),
    ("timestamp_start", "string"),
    ("timestamp_end", "string"),
    ("timestamp_arrival", "string"),
    ("export_proto_seqno", "long"),
    ("export_proto_version", "long"),
    ("packets", "long"),
    ("flows", "long"),
    ("bytes", "long"),
    ("writer_id", "string"),
]

# Record name and namespace of the flow record's schema.
RECORD_NAME = "netflow"
RECORD_NAMESPACE = "netflow.avro"

FLOW_COLUMNS: list[str] = [name for name, _ in FLOW_FIELDS]
STRING_COLUMNS: list[str] = [n for n, t in FLOW_FIELDS if t == "string"]
LONG_COLUMNS: list[str] = [n for n, t in FLOW_FIELDS if t == "long"]
TIME_COLUMNS: list[str] = ["timestamp_start", "timestamp_end", "timestamp_arrival"]

_SPARK_TYPES = {"string": T.StringType(), "long": T.LongType()}
_SQL_TYPES = {"string": "STRING", "long": "BIGINT"}

FLOW_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in FLOW_FIELDS])

# Columns of a broker's stream source: one row per message.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS: list[str] = [f.name for f in ENVELOPE_SCHEMA.fields]
POSITION_COLUMNS: list[str] = ["topic", "partition", "offset"]


def flow_ddl_columns() -> str:
    """Column list for CREATE TABLE, in wire order."""
    return ",\n  ".join(f"{n} {_SQL_TYPES[t]}" for n, t in FLOW_FIELDS)


def avro_schema_json() -> str:
    """The record as Avro schema JSON, for the native from_avro/to_avro route."""
    return json.dumps(
        {
            "namespace": RECORD_NAMESPACE,
            "type": "record",
            "name": RECORD_NAME,
            "fields": [{"name": n, "type": t} for n, t in FLOW_FIELDS],
        }
    )
