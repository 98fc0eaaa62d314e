"""WARC archives of web pages, compressed record by record with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary, built from
the archive's own first records; every record follows as a frame of its own, so
one record can be read without the others.  Pages with equal payloads are
stored once; later ones are revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.rows import map_rows
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame.  Spark's text writer ends each record with it, and readers pass over it.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEVEL = 3
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """A header value without line breaks."""
    return " ".join(value.split())


def write_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without the payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {_line(url or '')}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[: int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary from records; raw record text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def compress_archive(records: Iterable[bytes]) -> Iterator[bytes]:
    """Frames of one archive: the dictionary's skippable frame joined to the first record, then each further record."""
    records = iter(records)
    first: list[bytes] = []
    size = 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    for group in (first, records):
        for record in group:
            yield lead + writer.compress(record)
            lead = b""


def read_archive(data: bytes) -> Iterator[bytes]:
    """The records of one archive, in order."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic = struct.unpack_from("<I", view, at)[0]
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = struct.unpack_from("<I", view, at + 4)[0]
            if magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        # The frame states its record's size, so the output is bounded; unused input is the next frame.
        frame = reader.decompressobj()
        parts, start = [], at
        while not frame.eof:
            chunk = view[start : start + (64 << 10)]
            parts.append(frame.decompress(chunk))
            start += len(chunk)
        at = start - len(frame.unused_data)
        yield b"".join(parts)


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, refers_to)`` of every page whose payload an earlier page has; only ids and digests are shuffled.

    Payloads under ``least_bytes`` are never referred to.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = pages.where(F.length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    first = marked.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return marked.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archives: int | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.zst`` content below ``path``.

    A null ``html`` is an empty payload.  Page ids must be unique and not null.
    Spark's own writer commits the files, so a task that is run again leaves no
    partial archive.  ``archives`` sets their number; by default Spark sizes them
    as it does shuffle partitions.
    """
    revisits = reliable_checkpoint(find_revisits(pages, least_bytes))
    # Pages are then dealt to archives without being sorted for the join.
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_ROW_LIMIT else revisits
    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    rows = rows.repartition(archives, "page_id") if archives else rows.repartition("page_id")

    def start():
        def records(rows: Iterable[tuple]) -> Iterator[bytes]:
            for page_id, url, html, refers_to in rows:
                payload = (html or "").encode()
                yield write_record(page_id, url, payload, payload_digest(payload), refers_to)

        return lambda rows: ((frame,) for frame in compress_archive(records(rows)))

    frames = map_rows(rows.select("page_id", "url", "html", "refers_to"), "frame binary", start)
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: ids, URL, type, digest, payload size and the payload (null for revisits)."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def start():
        def number(urn: str | None) -> int | None:
            return int(urn.strip("<>").rpartition(":")[2]) if urn else None

        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for (content,) in rows:
                for record in read_archive(content):
                    head, http, payload = read_record(record)
                    kind = head["warc-type"]
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"payload of {head['warc-record-id']} doesn't match its digest")
                    yield (
                        number(head["warc-record-id"]),
                        head["warc-target-uri"],
                        kind,
                        number(head.get("warc-refers-to")),
                        digest,
                        int(http["content-length"]),
                        payload if kind == "response" else None,
                    )

        return run

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    return map_rows(files, schema, start)
