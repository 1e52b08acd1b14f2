"""Legacy web archives (ARC) converted to WARC.

ARC files start with a description that names their version and header fields; each record is
one header line, whose last field declares the length of what follows.  The converter keeps
every record and makes up what WARC adds: record ids, full timestamps, record types and payload
digests.  Payloads met before become revisits that refer to the record holding them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.llm.staging import stage

WARC = "WARC/1.1"
RECORD = "record_id string, file string, uri string, ip string, date string, mime string, headers string, digest string, bytes long"
#: Bytes of records that leave a task's Python at a time.
BATCH_BYTES = 8 << 20


def opened(content: bytes) -> BinaryIO:
    """A stream over an archive, compressed as a whole, by record, or not at all."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def arc_records(stream: BinaryIO, name: str) -> Iterator[dict]:
    """The records of one ARC file, without its description.  Lines that are no header of this
    file's version, as behind a damaged one, are passed over up to the next that is."""
    fields: list[str] = []
    number = 0
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        # Counted from the end, because an address may hold spaces.
        spare = len(values) - len(fields) if fields else 0
        if not values[-1].isdigit() or fields and (spare < 0 or ":" not in values[0] or not values[spare + fields.index("archive-date")].isdigit()):
            continue
        body = stream.read(int(values[-1]))
        if values[0].startswith("filedesc:"):
            # The second line of the description names this version's header fields.
            fields = body.decode("utf-8", "replace").split("\n")[1].strip().lower().split(" ")
            continue
        values = [" ".join(values[: spare + 1]), *values[spare + 1:]]
        known = dict(zip(fields, values))
        head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        number += 1
        stamp = known.get("archive-date", values[2] if len(values) > 2 else "").ljust(14, "0")
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}>", "file": name, "uri": values[0],
               "ip": known.get("ip-address", values[1] if len(values) > 1 else ""),
               "date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
               "mime": known.get("content-type", "application/octet-stream"), "headers": (head + gap).decode("latin-1"),
               "digest": hashlib.sha1(payload).hexdigest(), "bytes": len(payload), "payload": payload}


def warc_records(stream: BinaryIO, name: str) -> Iterator[dict]:
    """The response, resource and revisit records of one WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            named[key.lower()] = value.strip()
        body = stream.read(int(named["content-length"]))
        if named["warc-type"] not in ("response", "resource", "revisit"):
            continue
        head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        digest = base64.b32decode(named["warc-payload-digest"].removeprefix("sha1:")).hex()
        yield {"record_id": named["warc-record-id"], "file": name, "uri": named["warc-target-uri"], "ip": named.get("warc-ip-address", ""),
               "date": named["warc-date"], "mime": named.get("warc-identified-payload-type", ""), "headers": (head + gap).decode("latin-1"),
               "digest": digest, "bytes": len(payload), "payload": payload, "type": named["warc-type"],
               "refers_to": named.get("warc-refers-to"), "intact": named["warc-type"] == "revisit" or hashlib.sha1(payload).hexdigest() == digest}


def read_archive(spark: SparkSession, folder: str, reader, schema: str) -> DataFrame:
    """The named columns of all records in the archive files under ``folder``."""
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for record in reader(opened(content.as_py()), path.as_py().rsplit("/", 1)[-1]):
                    rows.append([record[n] for n in names])
                    size += record["bytes"] if "payload" in names else 100
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) if n in ("refers_to",) else pa.array(c)
                                                      for n, c in zip(names, zip(*rows))], names)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    return read_archive(spark, folder, arc_records, RECORD + ", payload binary" * payload)


def read_warc(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """Records with their type, the record they refer to, and whether the payload has its digest."""
    return read_archive(spark, folder, warc_records, RECORD + ", type string, refers_to string, intact boolean" + ", payload binary" * payload)


def write_records(rows: DataFrame, folder: str, separator: str) -> None:
    """Writes the binary column ``record`` as gzip files through Spark's own committed output,
    on any storage that Spark reaches."""
    (rows.select(F.col("record").cast("string")).write.option("lineSep", separator)
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder))


def warc_record(kind: str, record_id: str, date: str, block: bytes, **named: str | None) -> bytes:
    content = "application/warc-fields" if kind == "warcinfo" else "application/http;msgtype=response" if block.startswith(b"HTTP/") else "application/octet-stream"
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "Content-Type": content, "Content-Length": len(block),
             **{key.replace("_", "-"): value for key, value in named.items() if value}}
    return "\r\n".join([WARC, *(f"{k}: {v}" for k, v in lines.items()), "", ""]).encode() + block


def convert_arc(spark: SparkSession, source: str, target: str, order: list[Column] | None = None, least_bytes: int = 1_000) -> None:
    """Converts all ARC files under ``source`` to WARC files in the new folder ``target``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the first by ``order``
    (columns of :func:`read_arc`; by default the earliest) is kept whole; the others become
    revisits that hold their HTTP headers only.  Payloads move once, by record id, so no
    payload shared by many records gathers in one task."""
    keys = [*(order or [F.col("date")]), F.col("record_id")]
    listed = stage(read_arc(spark, source).select("record_id", "digest", "bytes", F.struct(*(k.alias(f"k{i}") for i, k in enumerate(keys))).alias("rank")), "arc")
    same = listed.filter(F.col("bytes") >= least_bytes)
    first = same.groupBy("digest").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (same.join(first, "digest").select("record_id", F.col("first")[f"k{len(keys) - 1}"].alias("refers_to")).filter("record_id != refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = False
        for batch in batches:
            rows = batch.to_pylist()
            records = [] if begun or not rows else [warc_record(
                "warcinfo", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, rows[0]['record_id'])}>", rows[0]["date"],
                b"format: WARC File Format 1.1\r\n")]
            begun = begun or bool(rows)
            for r in rows:
                head, again = r["headers"].encode("latin-1"), r["refers_to"]
                records.append(warc_record(
                    "revisit" if again else "response" if head else "resource", r["record_id"], r["date"], head if again else head + r["payload"],
                    WARC_Target_URI=r["uri"], WARC_IP_Address=r["ip"], WARC_Identified_Payload_Type=r["mime"],
                    WARC_Payload_Digest="sha1:" + base64.b32encode(bytes.fromhex(r["digest"])).decode(), WARC_Refers_To=again,
                    WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                    WARC_Truncated="length" if again else None))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    whole = read_arc(spark, source, payload=True).join(revisits, "record_id", "left")
    write_records(whole.mapInArrow(write, "record binary"), target, "\r\n\r\n")
