"""Documents packed into training sequences of a fixed number of tokens.

Placement follows the sum-of-squares rule: with N(g) the number of open
sequences that have room for g more tokens, a document goes to the open
sequence for which the sum of N(g) squared grows least; a new sequence starts
only when no open one has room. That keeps many different gaps on offer, so
later, shorter documents find one that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.tokens import TextEncoder, by_text_size
from clickstream.sources.storage import ensure_checkpoint_dir
from clickstream.sources.tables import read_table

PIECES_PER_TASK = 200_000


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first piece if need be."""
    first = length % capacity or capacity
    return [(0, min(length, first)), *((start, capacity) for start in range(first, length, capacity))]


class SumOfSquares:
    """Open sequences of one task; ``place`` puts one length at a time."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for ``length`` tokens, 1 to ``capacity``."""
        room, left = self.counts[length:], self.counts[:self.capacity + 1 - length]
        growth = np.where(room > 0, 2 * (left - room) + 2, np.iinfo(np.int64).max)
        if room[0]:
            growth[0] = 1 - 2 * room[0]  # a full sequence no longer counts
        best = int(growth.argmin())
        gap = length + best if room[best] else self.capacity  # a new sequence
        if gap == self.capacity:
            sequence, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of ``doc_id, text``: ``doc_id, piece, start, length, ids_crc32``. Null text is empty."""
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "piece", "start", "length", "ids_crc32")])

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            for some in by_text_size(batch, 1):
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, k, start, length, zlib.crc32(ids[start:start + length]))
                             for k, (start, length) in enumerate(cut(len(ids), capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id, piece, length``.

    Tasks of about ``PIECES_PER_TASK`` pieces pack on their own, longest
    first; only the last few sequences of a task stay partly empty.
    """
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    names = pieces.columns
    added = [pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64())]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SumOfSquares(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = np.array([packer.place(n) for n in batch.column(names.index("length")).to_pylist()], np.int64)
            places = places.reshape(-1, 2)
            columns = [*batch.columns, pa.array(first + places[:, 0]), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([*batch.schema, *added]))

    dealt = (pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{kinds}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Every document's pieces with their place: a row per piece.

    Rows that share a doc_id are packed each by itself; an empty table gives
    no rows. Ids are kept only as checksums.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = tokenized_pieces(documents, tokenizer_file, end_id, capacity).checkpoint()
    return pack_pieces(pieces, capacity).withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the stored documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
