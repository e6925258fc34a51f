"""Web archives: a deterministic sharded writer of WARC 1.1 files, and its reader.

Records are range-sorted by key. Map tasks build each record (HTTP and WARC
headers, digests, one gzip member), so only compressed records are shuffled; a
writing task gets one key range in order and starts a new file when the current
one reaches ``file_bytes``. Ranges depend on the keys and payload sizes alone:
the same table gives the same files, byte for byte, on any cluster.

Of records with equal payloads of at least ``revisit_from`` bytes, the one with
the largest key holds the payload and the others refer to it. Tasks write under
temporary names; once all have ended, their files get their final names and a
manifest lists them. Readers follow the manifest, so files left by failed tasks
are never read.

A null payload is archived as an empty one. A null URL leaves the target out,
and a null key sorts first and has an empty record id. Rows that repeat a key
are all archived.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

GZIP = 31  # zlib's window setting for gzip members
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest.json"
SAMPLED_KEYS_PER_RANGE = 64
READ_SCHEMA = "record_key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
MEMBER_SCHEMA = "shard int, record_key {key}, digest binary, is_page boolean, url string, size long, refers_to string, member binary"


# -- records ---------------------------------------------------------------


def _record_id(key: str | None) -> str:
    return f"<urn:record:{quote(key or '', safe='')}>"


def _key_of(record_id: str | None) -> str | None:
    return unquote(record_id[len("<urn:record:"):-1]) or None if record_id else None


def build_record(kind: str, key: str | None, url: str | None, date: str, size: int, sha1: bytes, payload: bytes = b"", refers_to: str | None = None) -> bytes:
    """One record as a gzip member. A revisit's block has the HTTP header of the payload it stands for."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    base32 = lambda digest: base64.b32encode(digest).decode()
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(key)}", f"WARC-Date: {date}",
        # Control characters and white space would end the header line early.
        *([f"WARC-Target-URI: {''.join(quote(c) if ord(c) <= 32 or ord(c) == 127 or c == '%' else c for c in url)}"] if url is not None else []),
        *([f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"] if kind == "revisit" else []),
        f"WARC-Payload-Digest: sha1:{base32(sha1)}", f"WARC-Block-Digest: sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    return zlib.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, GZIP)


def parse_record(record: bytes) -> dict:
    """The fields of READ_SCHEMA; raises ValueError when a digest doesn't fit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = headers["WARC-Type"] == "revisit"
    if hashlib.sha1(block).digest() != base64.b32decode(headers["WARC-Block-Digest"].removeprefix("sha1:")) or not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    url = headers.get("WARC-Target-URI")
    return {
        "record_key": _key_of(headers["WARC-Record-ID"]), "url": None if url is None else unquote(url), "record_type": headers["WARC-Type"],
        "refers_to": _key_of(headers.get("WARC-Refers-To")), "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest.hex(),
        "payload": None if revisit else payload,
    }


# -- Spark source and sink ---------------------------------------------------


@dataclass
class ArchiveFiles(WriterCommitMessage):
    """Files that one task wrote: temporary name, final name, records, bytes."""

    files: list[tuple[str, str, int, int]]


class _ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int, date: str):
        self.path, self.file_bytes, self.date = path, file_bytes, date
        self.temporary = f"_temporary/{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveFiles:
        store, root = fs.FileSystem.from_uri(self.path)
        attempt, files, out, original = uuid.uuid4().hex, [], None, (None, None, None)
        for batch in iterator:
            for row in batch.to_pylist():
                if not row["is_page"]:  # sorts before the page that it is about
                    original = (row["record_key"], row["digest"], row["refers_to"])
                    continue
                key = None if row["record_key"] is None else str(row["record_key"])
                member = row["member"]
                if (row["record_key"], row["digest"]) == original[:2]:
                    member = build_record("revisit", key, row["url"], self.date, row["size"], row["digest"], refers_to=original[2])
                if out is None or files[-1][3] >= self.file_bytes:
                    if out:
                        out.close()
                    name = f"{row['shard']:06d}-{len(files):05d}.warc.gz"
                    files.append([f"{self.temporary}/{attempt}-{name}", name, 0, 0])
                    store.create_dir(posixpath.join(root, self.temporary))
                    out = store.open_output_stream(posixpath.join(root, files[-1][0]), compression=None)
                out.write(member)
                files[-1][2] += 1
                files[-1][3] += len(member)
        if out:
            out.close()
        return ArchiveFiles([tuple(f) for f in files])

    def commit(self, messages: list[ArchiveFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: f[1])
        for temporary, name, _, _ in files:
            store.move(posixpath.join(root, temporary), posixpath.join(root, name))
        listed = {"files": [{"name": name, "records": n, "bytes": size} for _, name, n, size in files]}
        with store.open_output_stream(posixpath.join(root, f".{MANIFEST}"), compression=None) as out:
            out.write(json.dumps(listed, indent=1).encode())
        store.move(posixpath.join(root, f".{MANIFEST}"), posixpath.join(root, MANIFEST))

    def abort(self, messages: list[ArchiveFiles | None]) -> None:
        """Nothing to undo: without a manifest the files are never read."""


@dataclass
class _ArchiveFile(InputPartition):
    name: str


class _ArchiveReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload

    def partitions(self) -> list[_ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(posixpath.join(root, MANIFEST), compression=None) as f:
            return [_ArchiveFile(x["name"]) for x in json.loads(f.read())["files"]]

    def read(self, partition: _ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, _ArchiveFile):  # an archive without files
            return
        schema = pa.schema([("record_key", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        store, root = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with store.open_input_stream(posixpath.join(root, partition.name), compression=None) as f:
            for record in members(f):
                rows.append(parse_record(record))
                if not self.with_payload:
                    rows[-1]["payload"] = None
                held += len(record)
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    data = b""
    while True:
        unpack, parts = zlib.decompressobj(GZIP), []
        while not unpack.eof:
            data = data or stream.read(1 << 20)
            if not data:
                if parts:
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
        yield b"".join(parts)


class WarcSource(DataSource):
    """``format("warc")``: options path, file_bytes and date to write, with_payload to read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _ArchiveReader(self.options["path"], self.options.get("with_payload", "true") == "true")

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _ArchiveWriter(self.options["path"], int(self.options["file_bytes"]), self.options["date"])


# -- jobs ----------------------------------------------------------------------


def _range_starts(digests: DataFrame, range_bytes: int) -> list:
    """Keys at which a new range starts, from a sample of the keys that their hashes choose."""
    total = digests.agg(F.count("record_key").alias("rows"), F.sum("size").alias("bytes")).first()
    ranges = -(-(total["bytes"] or 0) // range_bytes)
    if ranges < 2:
        return []
    every = max(1, total["rows"] // (ranges * SAMPLED_KEYS_PER_RANGE))
    sample = digests.where(F.col("record_key").isNotNull() & (F.pmod(F.xxhash64("record_key"), F.lit(every)) == 0))
    keys = sorted(r[0] for r in sample.select("record_key").collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def write_warc(
    pages: DataFrame, path: str, key: str, url: str, payload: str, date: str = "1970-01-01T00:00:00Z",
    revisit_from: int = 1000, range_bytes: int = 32 << 20, file_bytes: int = 8 << 20,
) -> None:
    """Archive every row of ``pages`` under ``path``, a new folder."""
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("record_key"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    digests = rows.select("record_key", F.unhex(F.sha1("payload")).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    starts = _range_starts(digests.select("record_key", "size"), range_bytes)
    large = digests.where(F.col("size") >= revisit_from).select("record_key", "digest")
    originals = large.groupBy("digest").agg(F.max("record_key").alias("refers_to"), F.count("*").alias("n")).where("n > 1 AND refers_to IS NOT NULL")
    revisits = (
        large.join(originals.drop("n"), "digest").where(~F.col("record_key").eqNullSafe(F.col("refers_to"))).distinct()
        .select("record_key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", F.col("refers_to").cast("string"))
    )
    both = rows.withColumns({"digest": F.lit(None).cast("binary"), "refers_to": F.lit(None).cast("string")}).unionByName(revisits)
    names = ["shard", "record_key", "digest", "is_page", "url", "size", "refers_to", "member"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.array(starts)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            shards = [0 if k is None else int(np.searchsorted(firsts, k, "right")) for k in keys] if starts else [0] * len(keys)
            digest, size, member = [], [], []
            for k, link, data, known in zip(keys, batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                data = data.as_py()
                digest.append(known.as_py() or hashlib.sha1(data).digest())
                size.append(None if data is None else len(data))
                member.append(None if data is None else build_record("response", None if k is None else str(k), link, date, len(data), digest[-1], data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards, pa.int32()), batch.column(0), pa.array(digest, pa.binary()), batch.column(2).is_valid(), batch.column(1),
                 pa.array(size, pa.int64()), batch.column(4), pa.array(member, pa.binary())], names)

    schema = T._parse_datatype_string(MEMBER_SCHEMA.format(key=rows.schema["record_key"].dataType.simpleString()))
    ordered = both.mapInArrow(packed, schema).repartitionById(len(starts) + 1, F.col("shard"))
    ordered = ordered.sortWithinPartitions("record_key", "digest", "is_page")
    ordered.write.format("warc").mode("append").options(path=path, file_bytes=str(file_bytes), date=date).save()


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every archived record, its digests checked; revisits have no payload of their own."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").options(path=path, with_payload=str(with_payload).lower()).load()
