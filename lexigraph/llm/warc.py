"""WARC archives with one shared Zstandard dictionary.

Every record is a Zstandard frame of its own, compressed with a dictionary
that was built from archived records.  The dictionary stands at the front of
each file in a skippable frame, as readers of ``.warc.zst`` files expect.  The
files are written by Spark's text writer, so they reach any file system that
Spark writes to, a lost executor leaves no half-written file, and failed tasks
are repeated.  That writer ends every row with a separator; an empty skippable
frame serves as one, and decompressors pass over it.

Of records with equal payloads the one with the smallest id is a response and
the others revisit it.

Defined cases: a null payload counts as empty, and empty payloads are equal
like any others; a null URL is written as an empty target; of rows with equal
ids one is the response; an empty table gives no files and no rows; with too
few records for a dictionary, files hold an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.rows import hashed_sample
from lexigraph.session import stage_table

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame: magic number 0x184D2A50 and length zero.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
# The dictionary is built from at most so many records and bytes of each.
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 1 << 13
DICTIONARY_BYTES = 1 << 16
# Compressed bytes given to the decompressor at a time.
CHUNK = 1 << 14
DATE = "2026-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record holding an HTTP response; a revisit leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{'' if refers_to is None else refers_to}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, ids, URL, digest, payload and its full length of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2].partition(b"\r\n")[0])
    number = lambda name: int(x) if (x := headers.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": length,
        "payload": payload,
    }


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary from sample records; empty if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def split_frames(file: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive file."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(file):
        magic, size = struct.unpack_from("<II", file, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:  # a skippable frame
            if magic == DICTIONARY_MAGIC and size:
                dictionary = zstandard.ZstdCompressionDict(file[at + 8 : at + 8 + size])
                reader = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(file[at : at + CHUNK]))
            at += min(CHUNK, len(file) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = DATE
) -> None:
    """Archive every row of ``pages`` under ``path``, one file per task.

    A task reads at most ``spark.sql.files.maxPartitionBytes``, which bounds
    the size of a file.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    numbered = stage_table(rows.withColumn("row", F.monotonically_increasing_id()), "archive-records")
    # Only payloads that occur more than once are looked up; most pages stay where they are.
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    copied = numbered.groupBy("sha1").agg(first, F.count(F.lit(1)).alias("copies")).where("copies > 1").select("sha1", "first")
    records = numbered.join(stage_table(copied, "copied-payloads"), "sha1", "left").select(
        "id", "url", "payload", F.col("first.id").alias("refers_to"), F.coalesce(F.col("row") != F.col("first.row"), F.lit(False)).alias("revisit")
    )
    sample = hashed_sample(numbered.select("row", "id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload")), "row", SAMPLE_RECORDS)
    samples = [
        record_bytes(r.id, r.url, bytes(r.payload), payload_digest(bytes(r.payload)), None, False, date)
        for r in sample.collect()
    ]
    dictionary = build_dictionary(samples)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        front = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            frames, front = front, []
            for page_id, url, payload, refers_to, revisit in zip(*(column.to_pylist() for column in batch.columns)):
                record = record_bytes(page_id, url, payload, payload_digest(payload), refers_to, revisit, date)
                frames.append(writer.compress(record))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = records.mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; the payload of a revisit is empty."""
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for record in split_frames(file.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 1 << 24:
                        yield _batch(rows, names)
                        rows, size = [], 0
                yield _batch(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
