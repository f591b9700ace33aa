"""Token ids in compact binary files, in document order.

Ids are stored in blocks by patched frame-of-reference coding: a block's
smallest id is taken off, the rest is packed at the bit width that holds a
chosen share of the values, and the few wider values go to an exception
list. A file also holds its documents' ids and lengths and the place where
each block starts, so a reader can decode any document without the others.

File layout, little-endian: ``MAGIC``; block size, number of documents,
number of blocks (32 bits each); number of ids (64 bits); a validity byte,
an id and a length (8, 64 and 32 bits) per document, column by column; block
starts (64 bits each, counted from the first block); the blocks. A block is
its minimum (32 bits), width (8), number of exceptions (16), the packed
values, the exceptions' positions (16 each) and values (32 each).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.llm import shards
from clickstream.llm.tokens import by_text_size, text_encoder
from clickstream.sources.storage import new_folder
from clickstream.sources.tables import read_table

MAGIC = b"PFORIDS1"
HEADER = struct.Struct("<8sIIIQ")
BLOCK = struct.Struct("<IBH")
BLOCK_IDS = 1024
PACKED_SHARE = 0.9
FILE_IDS = 4_000_000


def pack_block(ids: np.ndarray, packed_share: float = PACKED_SHARE) -> bytes:
    """One block of 1 to 65,535 ids."""
    low = ids.min()
    rest = (ids - low).astype("<u4")
    kth = max(0, int(np.ceil(packed_share * len(rest))) - 1)
    width = int(np.partition(rest, kth)[kth]).bit_length()
    wide = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return (BLOCK.pack(int(low), width, len(wide)) + np.packbits(bits, bitorder="little").tobytes()
            + wide.astype("<u2").tobytes() + rest[wide].tobytes())


def unpack_block(data: bytes, start: int, count: int) -> np.ndarray:
    """The ``count`` ids of the block that begins at ``start``."""
    low, width, exceptions = BLOCK.unpack_from(data, start)
    start += BLOCK.size
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=count * width,
                                    bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    start += size
    places = np.frombuffer(data, "<u2", exceptions, start)
    ids[places] = np.frombuffer(data, "<u4", exceptions, start + 2 * exceptions)
    return ids + np.uint32(low)


def pack_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """The documents' ids, one document after the other, as one file."""
    blocks = [pack_block(ids[i:i + block_ids]) for i in range(0, len(ids), block_ids)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join([
        HEADER.pack(MAGIC, block_ids, len(doc_ids), len(blocks), len(ids)),
        np.array([d is not None for d in doc_ids], np.uint8).tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array(lengths, "<u4").tobytes(), starts.astype("<u8").tobytes(), *blocks])


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, data: bytes):
        magic, self.block_ids, docs, blocks, self.n_ids = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size
        valid = np.frombuffer(data, np.uint8, docs, at)
        ids = np.frombuffer(data, "<i8", docs, at := at + docs)
        self.doc_ids = [i if v else None for i, v in zip(ids.tolist(), valid.tolist())]
        self.lengths = np.frombuffer(data, "<u4", docs, at := at + 8 * docs)
        self.ends = np.cumsum(self.lengths, dtype=np.int64)
        self.blocks = np.frombuffer(data, "<u8", blocks, at := at + 4 * docs)
        self.data, self.base = data, at + 8 * blocks
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _block(self, k: int) -> np.ndarray:
        if self._last[0] != k:
            count = min(self.block_ids, self.n_ids - k * self.block_ids)
            self._last = (k, unpack_block(self.data, self.base + int(self.blocks[k]), count))
        return self._last[1]

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's document number ``k``."""
        end = int(self.ends[k])
        start = end - int(self.lengths[k])
        if start == end:
            return np.zeros(0, "<u4")
        first = start // self.block_ids
        found = np.concatenate([self._block(b) for b in range(first, (end - 1) // self.block_ids + 1)])
        return found[start - first * self.block_ids:end - first * self.block_ids]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``doc_id, text`` and write the ids in ascending ``doc_id`` order; returns the manifest.

    The manifest has a row per file: ``part`` and ``number`` give the files'
    order, ``ids`` their size, which is about ``file_ids`` at most. Null and empty texts are just ``end_id``. Null
    doc_ids come first, and rows that share one are ordered by a hash of the text.
    """
    schema = pa.schema([("file", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], np.uint32)
        part, number = TaskContext.get().partitionId(), 0
        names, sizes, parts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = pack_file(names, sizes, np.concatenate(parts).astype("<u4"))
            return pa.RecordBatch.from_pylist([{"file": shards.write_file(f"{folder}/files", ".ids", data), "part": part,
                                                "number": number, "ids": held}], schema)

        for batch in batches:
            for piece in by_text_size(batch, 1):
                for doc_id, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1).to_pylist())):
                    names.append(doc_id)
                    parts += ids, end
                    sizes.append(len(ids) + 1)
                    held += sizes[-1]
                    if held >= file_ids:
                        yield close()
                        names, sizes, parts, held, number = [], [], [], 0, number + 1
        if names:
            yield close()

    ordered = (documents.select("doc_id", "text").withColumn("hash", F.xxhash64("text")).repartitionByRange("doc_id", "hash")
               .sortWithinPartitions("doc_id", "hash").drop("hash"))
    return shards.store_manifest(ordered.mapInArrow(write, "file string, part long, number long, ids long"), folder)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch.column(0), batch.column(1)):
                file = TokenFile(content.as_py())
                crcs = [zlib.crc32(file.document(k).tobytes()) for k in range(len(file.doc_ids))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids, pa.int64()), pa.array(first.as_py() + file.ends - file.lengths, pa.int64()),
                    pa.array(file.lengths.astype(np.int64)), pa.array(crcs, pa.int64())], schema=schema)

    return shards.read_files(placed, folder).select("first", "content").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored documents as token files and list what the files hold, a row per document."""
    folder = new_folder(spark, "token-files")
    manifest = write_token_files(read_table(spark, root, "documents"), folder,
                                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(manifest, folder)
