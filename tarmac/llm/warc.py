"""Write web pages as WARC archives with a shared Zstandard dictionary, and read them.

Every archive starts with a skippable frame that holds the dictionary, and
every record is a frame of its own, so a reader can start at any record once
it has the dictionary. Pages with the payload of an earlier page (of at least
``least_bytes``) become revisit records without a payload.

Archives are written by Spark's file writer, so they appear whole or not at
all and can go to any store that Spark writes to. Its row separator is an
empty skippable frame, which readers ignore.

Edge cases: a null html is an empty payload; a null url is replaced by the
record's own id; repeated rows of one page are archived once each with the
same record type; an empty table leaves an empty folder.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame, plain ASCII as a row separator must be.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_RECORD_ID = "<urn:page:{}>"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
#: Most bytes of one page that go into the dictionary's training sample.
SAMPLE_BYTES = 64 << 10


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary of at most ``size`` bytes from sample records."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        # Too few or too short samples to train on: their own text serves as the dictionary.
        return (b"".join(samples) + _HTTP)[-size:]


def _load(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)


def _record(row: dict, date: str) -> bytes:
    own = _RECORD_ID.format(row["page_id"])
    url = "".join(c for c in row["url"] or own[1:-1] if c.isprintable() and not c.isspace())
    fields = [
        ("WARC-Type", "revisit" if row["refers_to"] is not None else "response"), ("WARC-Record-ID", own), ("WARC-Target-URI", url),
        ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{row['digest']}"), ("X-Payload-Length", str(row["bytes"])),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if row["refers_to"] is not None:
        fields += [
            ("WARC-Refers-To", _RECORD_ID.format(row["refers_to"])),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    block = _HTTP + (row["payload"] or b"")
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, dictionary_bytes: int = 64 << 10, sample_pages: int = 1000, least_bytes: int = 100, level: int = 3) -> None:
    """Archive ``pages`` (page_id, url, html) in ``folder``.

    The dictionary is built from at most ``sample_pages`` pages, taken in hash
    order of their id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    sample = pages.orderBy(F.xxhash64("page_id"), "page_id").select(F.substring("payload", 1, SAMPLE_BYTES).alias("payload")).limit(sample_pages)
    dictionary = build_dictionary([bytes(r.payload) for r in sample.collect()], dictionary_bytes)
    first = (
        pages.where(F.col("bytes") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    revisit = F.col("first") != F.col("page_id")
    records = pages.join(first, "digest", "left").select(
        "page_id", "url", "digest", "bytes", F.when(revisit, F.col("first")).alias("refers_to"),
        F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_load(dictionary))
        opening = [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                frames = opening + [compressor.compress(_record(r, date)) for r in batch.slice(at, 200).to_pylist()]
                opening = []
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = records.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", _SEPARATOR).option("compression", "none").option("maxRecordsPerFile", 0).text(folder)


def frames(archive: memoryview) -> Iterator[bytes]:
    """The decompressed records of an archive."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        kind, size = struct.unpack_from("<II", archive, at) if at + 8 <= len(archive) else (0, 0)
        if kind in _SKIPPABLE:
            if kind == DICTIONARY_FRAME and at == 0:
                decompressor = zstandard.ZstdDecompressor(dict_data=_load(bytes(archive[8 : 8 + size])))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            block = archive[at : at + (64 << 10)]
            if not len(block):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(block))
            at += len(block) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Page, payload size and digest, type and reference of a record, checked against its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    number = lambda urn: urn[len("<urn:page:") : -1] if urn else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")), "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) of all records in ``folder``.

    Sizes and digests of responses are computed from the payload read.
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in frames(memoryview(content.as_buffer())):
                    rows.append(parse_record(record))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(columns, kinds))))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(columns, kinds))))

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select("content").mapInArrow(
        read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    )
