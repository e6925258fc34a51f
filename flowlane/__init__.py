"""flowlane: network-flow ingest and load generation on Apache Spark.

Flow records travel as bare binary records (a flat 17-field record of
strings and 64-bit longs) on a partitioned message log. flowlane builds
synthetic flow load, encodes and publishes it, reads the log as a batch or
a checkpointed stream, decodes the payloads into typed columns and appends
them to compressed tables that can be partitioned, compacted and audited.
Everything is expressed with DataFrames and Structured Streaming.
"""

from flowlane.schema import FLOW_COLUMNS, FLOW_SCHEMA, ENVELOPE_SCHEMA

__all__ = ["FLOW_COLUMNS", "FLOW_SCHEMA", "ENVELOPE_SCHEMA"]
