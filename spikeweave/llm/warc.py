"""Sharded WARC archives: writing them from a table, and reading them back.

Records are sorted by key over all shards.  Each task writes its range into
files that roll over by compressed size, under temporary names.  Only files of
successful tasks reach the manifest, and those are renamed to their final
names; a repeated task or commit gives the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64 << 20
SHARD_BYTES = 32 << 20
LEVEL = 5
ROWS = 2000
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "temporary string, name string, records long, bytes long, sha256 string"


def payload_digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to``, a revisit of that key's record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = payload_digest(payload)
    block = http if refers_to is not None else http + payload
    name = lambda k: f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'record {k}')}>"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", name(key if key is not None else f"{url} {digest}")), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if key is not None:
        fields.append(("X-Record-Key", key))
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", name(refers_to)), ("X-Refers-To-Key", refers_to)]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write_shard(folder: str, file_bytes: int, date: str):
    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        out, size, records, digest, done, noted, originals = None, 0, 0, None, [], None, {}
        for batch in batches:
            for key, refers_to, repeated, url, payload in zip(*(batch.column(c) for c in ("key", "refers_to", "repeated", "url", "payload"))):
                if not payload.is_valid:
                    # The notes on a key's repeated payloads sort in front of its records.
                    if key.as_py() != noted:
                        noted, originals = key.as_py(), {}
                    originals[repeated.as_py()] = refers_to.as_py()
                    continue
                if out is None:
                    temporary = f"{root}/_temporary/{attempt}-{len(done):05d}"
                    out, size, records, digest = store.open_output_stream(temporary), 0, 0, hashlib.sha256()
                key = key.as_py()
                target = originals.get(hashlib.sha1(payload.as_py()).hexdigest()) if key is not None and key == noted else None
                member = gzip.compress(record(key, url.as_py(), payload.as_py(), target, date), LEVEL, mtime=0)
                out.write(member)
                digest.update(member)
                size, records = size + len(member), records + 1
                if size >= file_bytes:
                    out.close()
                    done.append((temporary, f"{root}/part-{shard:05d}-{len(done):05d}.warc.gz", records, size, digest.hexdigest()))
                    out = None
        if out is not None:
            out.close()
            done.append((temporary, f"{root}/part-{shard:05d}-{len(done):05d}.warc.gz", records, size, digest.hexdigest()))
        names = ["temporary", "name", "records", "bytes", "sha256"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], schema=pa.schema(
            [("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))
    return run


def _commit(folder: str):
    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                # A repeated commit finds the file under its final name already.
                if store.get_file_info(temporary).type == fs.FileType.File:
                    store.move(temporary, name)
            yield batch
    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (key, url, payload) as gzipped WARC files into the new folder ``folder``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest key is a response and the others revisit it.  A null
    payload is empty, a null url has no target line, and records without a
    key are responses; so are rows that repeat the largest key.  Returns the
    manifest: a row per file with its name, records, bytes and SHA-256.  No
    rows give no files.  ``folder`` is any place that PyArrow and all
    executors can write to.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("key").cast("long").alias("key"), "url",
                         F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    pages.select("key", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest")) \
        .write.parquet(f"{folder}/_digests")
    digests = spark.read.parquet(f"{folder}/_digests")
    shards = math.ceil(((digests.agg(F.sum("size")).first()[0] or 0) + 1) / SHARD_BYTES)
    large = digests.where((F.col("size") >= least_bytes) & F.col("key").isNotNull())
    shared = large.groupBy("digest").agg(F.max("key").alias("refers_to"), F.min("key").alias("least")).where("least < refers_to")
    notes = (large.join(shared, "digest").where("key < refers_to").select("key", "refers_to", F.col("digest").alias("repeated")).distinct()
             .withColumn("url", F.lit(None).cast("string")).withColumn("payload", F.lit(None).cast("binary")))
    rows = pages.withColumns({"refers_to": F.lit(None).cast("long"), "repeated": F.lit(None).cast("string")}).unionByName(notes)
    rows = (rows.repartitionByRange(max(shards, spark.sparkContext.defaultParallelism), "key")
            .sortWithinPartitions("key", F.col("payload").isNotNull(), "url", F.sha1("payload")))
    rows.mapInArrow(_write_shard(folder, file_bytes, date), MANIFEST).write.parquet(f"{folder}/_written")
    written = spark.read.parquet(f"{folder}/_written")
    written.mapInArrow(_commit(folder), MANIFEST).drop("temporary").write.parquet(f"{folder}/_manifest")
    store.delete_dir(f"{root}/_temporary")
    return spark.read.parquet(f"{folder}/_manifest")


def _read_records(folder: str, payloads: bool):
    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    while line := file.readline():
                        if line.strip() != b"WARC/1.1":
                            raise ValueError(f"{name}: a record starts with {line[:40]!r}")
                        head = {}
                        while (line := file.readline().decode()) != "\r\n":
                            field, _, value = line.rstrip("\r\n").partition(": ")
                            head[field] = value
                        block = file.read(int(head["Content-Length"]))
                        file.read(4)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        whole = head["WARC-Type"] == "response"
                        if f"sha1:{payload_digest(block)}" != head["WARC-Block-Digest"] or whole and payload_digest(payload) != stated:
                            raise ValueError(f"{name}: record {head['WARC-Record-ID']} doesn't match its digest")
                        length = int(http.lower().rpartition(b"content-length:")[2].split()[0])
                        number = lambda k: int(head[k]) if k in head else None
                        rows.append({"key": number("X-Record-Key"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
                                     "payload_bytes": length, "payload_digest": stated, "refers_to": number("X-Refers-To-Key"),
                                     "payload": payload if payloads and whole else None})
                        held += len(payload)
                        if len(rows) >= ROWS or held >= SHARD_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives that ``write_archives`` put into ``folder``, checked against their digests.

    A revisit has the size and digest of the full payload, and a null payload;
    with ``payloads`` false the others are null too.
    """
    files = spark.read.parquet(f"{folder}/_manifest").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(
        _read_records(folder, payloads), "key long, url string, record_type string, payload_bytes long, "
        "payload_digest string, refers_to long, payload binary")
