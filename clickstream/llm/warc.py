"""Web archives (WARC) compressed with Zstandard and a dictionary per archive.

An archive starts with a skippable frame that holds the dictionary, itself
possibly compressed, followed by one frame per record. ``read_records``
takes such archives apart: it decodes one frame at a time with the archive's
dictionary and checks the version line, the required headers, the lengths
and the digest of every record. ``write_archives`` makes them from a table
of pages and stores a page only once: later pages with the same payload
become revisit records that name the first.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm import shards
from clickstream.sources.storage import new_folder
from clickstream.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_START = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
READ_STEP = 1 << 16

RECORD_SCHEMA = ("file string, position long, record_id string, record_type string, target_uri string, "
                 "payload_digest string, payload_bytes long, refers_to string, payload binary, error string")


class InvalidRecord(ValueError):
    """A frame that does not hold one well-formed record."""


def _frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """(position, decoded bytes) of each data frame; skippable frames are passed over."""
    dictionary, position = None, 0
    while position < len(archive):
        magic, size = struct.unpack_from("<II", archive, position) if position + 8 <= len(archive) else (0, 0)
        if magic in SKIPPABLE_MAGICS:
            if position + 8 + size > len(archive):
                raise InvalidRecord("archive ends inside a skippable frame")
            if magic == DICTIONARY_MAGIC and position == 0:
                data = bytes(archive[8:8 + size])
                if data.startswith(FRAME_START):
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                dictionary = zstandard.ZstdCompressionDict(data)
            position += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, end = [], position
        while not decoder.eof and end < len(archive):
            step = archive[end:end + READ_STEP]
            parts.append(decoder.decompress(step))
            end += len(step)
        if not decoder.eof:
            raise InvalidRecord("archive ends inside a frame")
        yield position, b"".join(parts)
        position = end - len(decoder.unused_data)


def _headers(lines: list[bytes]) -> dict[str, str]:
    out = {}
    for line in lines:
        name, colon, value = line.partition(b":")
        if not colon:
            raise InvalidRecord("header line without a colon")
        out[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    return out


def _length(headers: dict[str, str]) -> int:
    text = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]+", text):
        raise InvalidRecord("length is not a number")
    return int(text)


def parse_record(data: bytes) -> dict:
    """One decoded frame as the columns of a record; raises ``InvalidRecord``.

    The payload is the body of the stored HTTP response. A revisit has no
    body; its length is the one that its HTTP headers state.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not gap or not re.fullmatch(rb"WARC/1\.[01]", lines[0]):
        raise InvalidRecord("no WARC version line")
    headers = _headers(lines[1:])
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        raise InvalidRecord(f"missing header {missing[0]}")
    size = _length(headers)
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise InvalidRecord("record length differs from its header")
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "")
    payload, stated = rest[:size], size
    if headers.get("content-type", "").startswith("application/http"):
        http, gap, payload = payload.partition(b"\r\n\r\n")
        if not gap:
            raise InvalidRecord("HTTP headers do not end")
        stated = _length(_headers(http.split(b"\r\n")[1:]))
    if kind != "revisit":
        if len(payload) != stated:
            raise InvalidRecord("payload length differs from its header")
        if digest.startswith("sha256:") and hashlib.sha256(payload).hexdigest() != digest[7:]:
            raise InvalidRecord("payload digest differs from its header")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": kind,
            "target_uri": headers.get("warc-target-uri"), "payload_digest": digest.partition(":")[2] or None,
            "payload_bytes": stated, "payload": payload if kind != "revisit" else None,
            "refers_to": headers["warc-refers-to"].strip("<>") if headers.get("warc-refers-to") else None}


def parse_archive(archive: bytes) -> Iterator[dict]:
    """Every record of one archive, in order, with its position.

    A frame with an invalid record gives a row that has only its position
    and ``error``; damage after which no next frame can be found gives one
    such row and ends the archive.
    """
    last = 0
    try:
        for last, data in _frames(memoryview(archive)):
            try:
                yield {"position": last} | parse_record(data)
            except InvalidRecord as problem:
                yield {"position": last, "error": str(problem)}
    except (InvalidRecord, zstandard.ZstdError) as problem:
        yield {"position": last, "error": f"after this position: {problem}"}


def read_records(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of archives given as rows of ``file`` and ``content``, one row per record.

    Payloads are left out unless asked for. An empty archive has no records.
    """
    wanted = [name for name in pa_schema().names if with_payload or name != "payload"]
    schema = pa.schema([pa_schema().field(name) for name in wanted])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content")):
                rows, held = [], 0
                for record in parse_archive(content.as_py() or b""):
                    rows.append({"file": name.as_py()} | {k: v for k, v in record.items() if k in wanted})
                    held += len(record.get("payload") or b"") * with_payload
                    if len(rows) >= 5000 or held > shards.FILE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ", ".join(part for part in RECORD_SCHEMA.split(", ") if part.split()[0] in wanted)
    return files.select("file", "content").mapInArrow(read, ddl)


def pa_schema() -> pa.Schema:
    """``RECORD_SCHEMA`` for Arrow."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORD_SCHEMA.split(", "))])


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None,
                  captured: str) -> bytes:
    """One page as a record: a response, or a revisit of ``first_id`` if that is given."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    revisit = (f"WARC-Refers-To: <urn:page:{first_id}>\r\nWARC-Profile: {REVISIT_PROFILE}\r\n"
               if first_id is not None else "")
    head = (f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: <{name}>\r\n"
            f"WARC-Date: {captured}\r\nWARC-Target-URI: {uri}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{revisit}"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of at most ``size`` bytes, or none where the records are too few or too short."""
    try:
        return zstandard.train_dictionary(size, [r[:8192] for r in records], k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, captured: str = "2000-01-01T00:00:00Z",
                   shared_payload_bytes: int = 100, dictionary_bytes: int = 16384,
                   dictionary_records: int = 200) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` into archives under ``folder``; returns their manifest.

    Of pages with one payload of at least ``shared_payload_bytes``, that with
    the smallest ``page_id`` is stored as a response and the others as
    revisits. Repeated rows of that page are all responses, as are rows
    without a ``page_id``. Null html is an empty payload; a missing url is
    replaced by the record's own name. Every archive's dictionary is trained
    on its first ``dictionary_records`` records.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = (pages.where((F.octet_length("payload") >= shared_payload_bytes) & F.col("page_id").isNotNull())
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
             .where("pages > 1").drop("pages"))
    marked = pages.join(first, "digest", "left").withColumn(
        "first_id", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting, held, compressor, records = [], [], 0, None, 0

        def start() -> None:
            nonlocal compressor
            dictionary = train_dictionary(waiting, dictionary_bytes)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            if dictionary:
                data = zstandard.ZstdCompressor(level=3).compress(dictionary.as_bytes())
                out.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)

        def flush() -> None:
            nonlocal held
            if compressor is None:
                start()
            frames = [compressor.compress(record) for record in waiting]
            out.extend(frames)
            held += sum(map(len, frames))
            waiting.clear()

        def close() -> pa.RecordBatch:
            nonlocal held, compressor, records
            flush()
            name = shards.write_file(f"{folder}/files", ".warc.zst", b"".join(out))
            row = pa.RecordBatch.from_pylist([{"file": name, "records": records}],
                                             pa.schema([("file", pa.string()), ("records", pa.int64())]))
            out.clear()
            held, compressor, records = 0, None, 0
            return row

        waiting_bytes = 0
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, text, digest, first_id = (batch.column(k)[i].as_py() for k in range(5))
                waiting.append(format_record(page_id, url, text.encode(), digest, first_id, captured))
                records += 1
                waiting_bytes += len(waiting[-1])
                if len(waiting) >= dictionary_records or waiting_bytes >= shards.FILE_BYTES:
                    waiting_bytes = 0
                    flush()
                    if held >= shards.FILE_BYTES:
                        yield close()
        if records:
            yield close()

    columns = marked.select("page_id", "url", "payload", "digest", "first_id")
    return shards.store_manifest(columns.mapInArrow(write, "file string, records long"), folder)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the stored pages and list what the archives hold, a row per page.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for a revisit, whose ``refers_to`` is the page that holds it. ``error``
    is null unless a record can't be read back.
    """
    folder = new_folder(spark, "page-archives")
    manifest = write_archives(read_table(spark, root, "pages"), folder)
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_records(shards.read_files(manifest, folder)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", "file", "position", "error")
