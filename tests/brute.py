"""Brute-force Python versions of the message-log jobs, for comparison."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq

from flowlane.schema import FLOW_COLUMNS
from tests.plain_codec import decode_record

TIME_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?Z?$", re.ASCII)


def log_rows(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/flow_messages.parquet").to_pylist()


def distinct_positions(rows, topics=None) -> dict:
    out = {}
    for r in rows:
        if topics is not None and r["topic"] not in topics:
            continue
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def landed(tables_dir: str, topics) -> Counter:
    """Multiset of flow tuples an ingest of ``topics`` must land."""
    out = Counter()
    for r in distinct_positions(log_rows(tables_dir), topics).values():
        status, rec, _ = decode_record(r["value"])
        assert status != "malformed"
        out[tuple(None for _ in FLOW_COLUMNS) if status == "null" else tuple(rec[c] for c in FLOW_COLUMNS)] += 1
    return out


def parse_time(text):
    if text is None:
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".")[1:].ljust(6, "0")
    try:
        return datetime.strptime(f"{m.group(1)} {m.group(2)}.{frac}", "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
