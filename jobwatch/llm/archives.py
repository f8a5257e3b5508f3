"""Converting legacy ARC web archives to WARC.

An ARC file is a run of records: a header line, then as many bytes as the
line declares, then a line feed. Version 1 headers have five fields, version
2 headers ten; the first record of a file says which. From each record the
converter makes a WARC record with an identifier, an ISO timestamp, a type
and digests. Of records with equal payloads one keeps its payload and the
others revisit it.

Spark writes the archives as text files whose line separator is the WARC
record separator, so that every file system Spark can write to will do, and
reads them as binary files.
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
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.batches import materialize

#: Header fields of an ARC record by version.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: What stands between two WARC records.
SEPARATOR = "\r\n\r\n"
#: Options of Spark's text writer for quick compression.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
RECORD = "record_id string, url string, ip string, date string, mime string, http binary, payload binary, payload_bytes long, sha1 string"
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # of URLs, as the UUID standard gives it


def parse_arc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record, but for the record that describes the file.

    Fields that a version lacks are absent. A damaged header or a record cut short is an error.
    """
    version = "1"
    for head in iter(file.readline, b""):
        line = head.decode("utf-8", "surrogateescape").rstrip("\r\n")
        if not line:
            continue
        values = line.split(" ")
        length = int(values[-1])
        content = file.read(length)
        if len(content) < length:
            raise ValueError(f"ARC record cut short: {line[:200]}")
        if line.startswith("filedesc://"):
            version = content.split(b" ", 1)[0].decode()
            continue
        names = ARC_FIELDS[version]
        if len(values) < len(names):
            raise ValueError(f"not a version {version} ARC header: {line[:200]}")
        spare = len(values) - len(names)  # spaces that a URL holds
        yield dict(zip(names, [" ".join(values[: spare + 1]), *values[spare + 1 :]], strict=True)), content


def _opened(data: bytes) -> BinaryIO:
    """An archive's records as a stream, so that only the packed file and one record are in memory."""
    return gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _timestamp(date: str) -> str:
    """An ARC date (yyyyMMddHHmmss, later parts may lack) as WARC writes it."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the ARC files in ``folder``, plain or gzip, with what its WARC record needs.

    ``http`` is the response's own header and ``payload`` what follows it;
    a record without an HTTP header is payload alone. Records that repeat
    in one capture get different identifiers by their place in the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, packed in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for k, (header, content) in enumerate(parse_arc(_opened(packed.as_py()))):
                    http, mark, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
                    named = uuid.uuid5(NAMESPACE, f"{path.rsplit('/', 1)[-1]} {k} {header['date']} {ascii(header['url'])}")
                    url = header["url"].encode("utf-8", "surrogateescape").decode("utf-8", "replace")
                    rows.append((f"urn:uuid:{named}", url, header["ip"], _timestamp(header["date"]), header["mime"], http + mark, payload, len(payload), hashlib.sha1(payload).hexdigest()))
                    size += len(content)
                    if size > 8_000_000:
                        yield _batch(rows, RECORD)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, RECORD)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")
    return files.mapInArrow(run, RECORD)


_KINDS = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], [name for name, _ in fields])


def mark_revisits(records: DataFrame, order: str, least: int = 1000) -> DataFrame:
    """``records`` with ``refers_to``, the identifier of the record with the same payload that keeps it.

    That is the one with the largest value in the column ``order``. It and
    records with payloads under ``least`` bytes refer to none (null).
    """
    long = records.where(F.col("payload_bytes") >= least)
    kept = long.groupBy("sha1", "payload_bytes").agg(F.max(F.struct(order, "record_id", "url", "date")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    kept = materialize(kept.select("sha1", "payload_bytes", *(F.col(f"kept.{c}").alias(f"kept_{c}") for c in ("record_id", "url", "date"))), "payloads")
    other = F.when(F.col("kept_record_id") != F.col("record_id"), F.col("kept_record_id"))
    return records.join(kept, ["sha1", "payload_bytes"], "left").withColumn("refers_to", other)


def _base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def warc_record(row: dict) -> bytes:
    """One WARC record without the separator that follows it."""
    revisit = row["refers_to"] is not None
    content = row["http"] if revisit else row["http"] + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if row["http"] else "resource",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{_base32(row['sha1'])}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}",
    }
    if revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{row['refers_to']}>",
            "WARC-Refers-To-Target-URI": row["kept_url"],
            "WARC-Refers-To-Date": row["kept_date"],
            "WARC-Truncated": "length",
        }
    fields |= {"Content-Type": "application/http; msgtype=response" if row["http"] else row["mime"], "Content-Length": str(len(content))}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + content


def write_warc(records: DataFrame, folder: str, per_file: int = 20_000) -> None:
    """Write marked ``records`` as gzip WARC files of at most ``per_file`` records each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 100):
                yield pa.RecordBatch.from_pydict({"record": pa.array([warc_record(r) for r in batch.slice(a, 100).to_pylist()], pa.binary())})

    made = records.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    made.write.options(**GZIP, lineSep=SEPARATOR, maxRecordsPerFile=per_file).text(folder)


def parse_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content block of each record."""
    while file.readline():
        lines = (line.decode().rstrip("\r\n") for line in iter(file.readline, b"\r\n"))
        header = dict(line.split(": ", 1) for line in lines)
        yield header, file.read(int(header["Content-Length"]))
        file.read(len(SEPARATOR))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the WARC files in ``folder``: its type, identifiers, HTTP header and payload.

    ``sha1`` is the declared payload digest in hexadecimal. A response whose
    payload doesn't match its digest is an error. A revisit has no payload.
    """
    schema = "record_id string, record_type string, url string, date string, refers_to string, sha1 string, http binary, payload binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("content"):
                rows, size = [], 0
                for header, content in parse_warc(_opened(packed.as_py())):
                    sha1 = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    http, mark, payload = content.partition(b"\r\n\r\n") if header["Content-Type"].startswith("application/http") else (b"", b"", content)
                    revisit = header["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != sha1:
                        raise ValueError(f"payload of {header['WARC-Record-ID']} doesn't match its digest")
                    refers = header["WARC-Refers-To"].strip("<>") if revisit else None
                    rows.append((header["WARC-Record-ID"].strip("<>"), header["WARC-Type"], header["WARC-Target-URI"], header["WARC-Date"], refers, sha1, http + mark, None if revisit else payload))
                    size += len(content)
                    if size > 8_000_000:
                        yield _batch(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, schema)


def convert(spark: SparkSession, arcs: str, warcs: str, order: F.Column, least: int = 1000) -> None:
    """Convert the ARC files in ``arcs`` to WARC files in the new folder ``warcs``.

    ``order`` is computed from a record's columns (see ``read_arc``); of
    records with equal payloads of ``least`` bytes or more, the one with its
    largest value keeps the payload. No records give no WARC records.
    """
    records = read_arc(spark, arcs).withColumn("order", order)
    write_warc(mark_revisits(records, "order", least), warcs)
