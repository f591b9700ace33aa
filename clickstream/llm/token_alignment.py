"""How the tokens of two tokenizers meet on the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at
the same byte, the text falls into groups, and all tokens of one tokenizer in a
group are linked with all of the other's there. Such links tell, for instance,
which token of one vocabulary stands for a token of the other.

Links come from sparse matrices in compressed rows. One matrix per tokenizer
tells which bytes a token covers; the product of the first with the second's
transpose holds the overlapping tokens, and runs of overlaps are the groups.
The product of the matrices that tell each token's group holds the links.

Neither tokenizer has a token that continues over the start of a space or line
feed, so the text is cut there and each distinct piece aligned once per chunk of
documents. A chunk also counts in how many of its documents an id pair is
linked. These counts are summed over all chunks by Spark and sent back to the
chunks that hold the pair.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstream.llm.tokens import ByteLevelEncoder, Pieces, by_text_size, cut, encodable_together, sizes_by_bytes, spread
from clickstream.sources.storage import new_folder
from clickstream.sources.tables import read_table

PIECES_AT_ONCE = 20_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("groups", pa.string()),
    ("pieces", pa.list_(pa.int32())), ("links_of_piece", pa.list_(pa.int32())), ("links", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32()))])
RESULT = ["doc_id", *COUNTS, "groups_sha256", "n_best", "count_sum"]


class Rows(NamedTuple):
    """A sparse matrix: row ``i`` holds ``values`` in ``columns`` from place ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def one_each(columns: np.ndarray) -> Rows:
    """A matrix with a single 1 per row."""
    return Rows(np.arange(len(columns) + 1), columns, np.ones(len(columns), np.int64))


def transposed(matrix: Rows, width: int) -> Rows:
    order = np.argsort(matrix.columns, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=width)))
    return Rows(starts, matrix.row_numbers()[order], matrix.values[order])


def product(a: Rows, b: Rows) -> Rows:
    """The matrix product by rows: row ``i`` adds up the rows of ``b`` that row ``i`` of ``a`` names."""
    sizes = np.diff(b.starts)[a.columns]
    found = spread(b.starts[a.columns], sizes)
    width = int(b.columns.max(initial=0)) + 1
    cells, inverse = np.unique(np.repeat(a.row_numbers(), sizes) * width + b.columns[found], return_inverse=True)
    values = np.bincount(inverse, np.repeat(a.values, sizes) * b.values[found], len(cells)).astype(np.int64)
    return Rows(np.searchsorted(cells, np.arange(len(a.starts)) * width), cells % width, values)


def groups_of_tokens(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's group number, from the byte lengths of both tokenizers' tokens over the same bytes."""
    covered = [Rows(np.append(0, np.cumsum(s)), np.arange(s.sum()), np.ones(s.sum(), np.int64)) for s in (a_sizes, b_sizes)]
    overlaps = product(covered[0], transposed(covered[1], int(b_sizes.sum())))
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    of_a = np.cumsum(np.append(False, first[1:] > last[:-1]))
    of_b = np.zeros(len(b_sizes), np.int64)
    of_b[overlaps.columns] = of_a[overlaps.row_numbers()]
    return of_a, of_b


class PieceEncoder:
    """A sentencepiece model over parts of a text, which get no space in front."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.token_bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self.sizes = np.array([len(token) for token in self.token_bytes])
        # The space that the model adds goes before a line feed, which no token continues.
        self.before = len(self.model.encode("\n"))

    def _ids(self, text: str) -> list[int] | None:
        """The ids of ``text``, or none if they stand for other bytes."""
        ids = self.model.encode("\n" + text, num_threads=1)[self.before:]
        return ids if b"".join(map(self.token_bytes.__getitem__, ids)) == text.encode() else None

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, piece after piece, and how many each piece has; none where they stand for other bytes."""
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for some in encodable_together(pieces):
            together = self._ids("".join(some))
            found = [together] if together is not None else [self._ids(piece) or [] for piece in some]
            ids += [np.array(part, np.int64) for part in found]
            sizes.append(np.array([len(part) for part in found]) if together is None else sizes_by_bytes(self.sizes[ids[-1]], some))
        return np.concatenate(ids), np.concatenate(sizes)


class Alignment(NamedTuple):
    """Of each piece: its counts (rows of ``COUNTS``) and written groups; and the id pairs of all links in order."""

    counts: np.ndarray
    written: list[str]
    pairs: np.ndarray


class Aligner:
    """Aligns pieces of text under a byte-level tokenizer file (a) and a sentencepiece model file (b)."""

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = ByteLevelEncoder.from_file(a_file), PieceEncoder(b_file)
        # A token's written form, followed by a comma or, as its side's last of a group, by the other sign.
        self.names = [f"{i}{sign}" for side, last in ((self.a, "|"), (self.b, ";"))
                      for i in range(len(side.sizes)) for sign in (",", last)]

    def _align(self, pieces: list[str]) -> Alignment:
        a, a_sizes = self.a.encode(pieces)
        b, b_sizes = self.b.encode(pieces)
        a, a_sizes = a.astype(np.int64)[np.repeat(b_sizes > 0, a_sizes)], a_sizes * (b_sizes > 0)
        groups = groups_of_tokens(self.a.sizes[a], self.b.sizes[b])
        links = product(one_each(groups[0]), transposed(one_each(groups[1]), int(groups[1].max(initial=-1)) + 1))
        linked, owner = links.row_numbers(), np.repeat(np.arange(len(pieces)), a_sizes)
        first = np.diff(groups[0], prepend=-1) > 0
        counts = np.stack([a_sizes, b_sizes, *(np.bincount(owner[of], minlength=len(pieces)) for of in (first, linked))])
        last = [np.diff(group, append=len(a)) > 0 for group in groups]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        names = np.concatenate([2 * a + last[0], 2 * (len(self.a.sizes) + b) + last[1]])[order].tolist()
        signs, ends = [self.names[i] for i in names], np.cumsum(a_sizes + b_sizes).tolist()
        written = ["".join(signs[start:end]) for start, end in zip([0, *ends], ends)]
        return Alignment(counts, written, (a[linked] << 32) | b[links.columns])

    def align(self, pieces: list[str]) -> Alignment:
        """Pieces that the second model changes have no tokens."""
        parts = [self._align(pieces[i:i + PIECES_AT_ONCE]) for i in range(0, max(1, len(pieces)), PIECES_AT_ONCE)]
        return Alignment(np.concatenate([part.counts for part in parts], axis=1), [w for part in parts for w in part.written],
                         np.concatenate([part.pairs for part in parts]))


def without_changed_texts(pieces: Pieces, changed: np.ndarray) -> Pieces:
    """``pieces`` with nothing left of texts that hold a ``changed`` piece."""
    kept = np.repeat(pieces.totals(changed.astype(np.int64)) == 0, np.diff(pieces.bounds))
    return Pieces(pieces.distinct, pieces.numbers[kept], np.append(0, np.cumsum(kept))[pieces.bounds])


def documents_per_pair(pieces: Pieces, sizes: np.ndarray, numbers: np.ndarray, pairs: int) -> np.ndarray:
    """How many texts hold each id pair, given the number of each piece's links and the links' pair numbers."""
    def distinct(owners: np.ndarray, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        cells = np.sort(owners * width + values)
        return np.divmod(cells[np.diff(cells, prepend=-1) > 0], width)

    owners = np.repeat(np.arange(len(pieces.bounds) - 1), np.diff(pieces.bounds))
    owners, used = distinct(owners, pieces.numbers, len(sizes) + 1)
    links = numbers[spread((np.cumsum(sizes) - sizes)[used], sizes[used])]
    return np.bincount(distinct(np.repeat(owners, sizes[used]), links, pairs + 1)[1], minlength=pairs)


def align_chunk(chunk: int, doc_ids: pa.Array, texts: list[str | None], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """A row per document with its pieces' numbers, and one with what the chunk's pieces and id pairs are."""
    pieces = cut([" " + text if text else None for text in texts])
    found = aligner.align(pieces.distinct)
    pieces = without_changed_texts(pieces, found.counts[0] == 0)
    pairs, numbers = np.unique(found.pairs, return_inverse=True)
    written = pa.array(found.written, pa.string()).take(pa.array(pieces.numbers))
    # The written pieces of a document follow each other in memory, so only the places where documents start differ.
    starts = np.frombuffer(written.buffers()[1], np.int32, len(written) + 1) if len(written) else np.zeros(1, np.int32)
    groups = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(starts[pieces.bounds].copy()), written.buffers()[2]])
    used = pa.ListArray.from_arrays(pa.array(pieces.bounds, pa.int32()), pa.array(pieces.numbers, pa.int32()))

    def batch(rows: int, **columns: pa.Array | np.ndarray | list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in SCHEMA], schema=SCHEMA)

    yield batch(len(texts), chunk=np.full(len(texts), chunk), doc_id=doc_ids, groups=pc.utf8_rtrim(groups, ";"), pieces=used,
                **{name: pieces.totals(of_piece) for name, of_piece in zip(COUNTS, found.counts)})
    yield batch(1, chunk=[chunk], links_of_piece=[found.counts[3]], links=[numbers], pairs=[pairs],
                documents=[documents_per_pair(pieces, found.counts[3], numbers, len(pairs))])


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align both tokenizers on each row of ``doc_id, text``; other columns are not read.

    Per document and chunk: ``chunk, doc_id``, the counts of tokens, groups and
    links, and ``groups``, written ``a1,a2|b1;a3|b2`` with the ids in order. A row
    without ``doc_id`` counts but with ``pairs`` describes its chunk. Strings of
    special tokens are ordinary text. Texts that are null or empty, or that a
    tokenizer changes, have no tokens. Repeated rows are documents of their own.
    """
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = Aligner(a_file, b_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in by_text_size(batch, 1):
                yield from align_chunk(chunk, some.column(0), some.column(1).to_pylist(), aligner)
                chunk += 1

    fields = ", ".join(f"{name} long" for name in ("chunk", "doc_id", *COUNTS))
    return documents.select("doc_id", "text").mapInArrow(
        align, f"{fields}, groups string, pieces array<int>, links_of_piece array<int>, links array<int>, "
               "pairs array<long>, documents array<int>")


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """``RESULT`` for each document of a stored ``align_tokenizers`` with digests of the groups.

    ``count_sum`` adds up, over a document's links, how many documents link
    their id pair; ``n_best`` counts the links whose pair no other pair of the
    same first id exceeds.
    """
    held = aligned.where("pairs is not null").select(
        F.col("chunk").alias("at"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("number", "held"))
    counted = held.select("at", "number", F.col("held.pairs").alias("pair"), F.shiftright("held.pairs", 32).alias("a"),
                          F.sum("held.documents").over(Window.partitionBy("held.pairs")).alias("count"))
    highest = counted.groupBy("a").agg(F.max("count").alias("highest"))  # at most a row per entry of the vocabulary
    scored = counted.join(F.broadcast(highest), "a").select("at", "number", "count", (F.col("count") == F.col("highest")).alias("best"))

    def total(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        described = texts.filter(pc.is_valid(texts["pairs"]))
        texts = texts.filter(pc.is_null(texts["pairs"]))
        sizes, links = (described[name].combine_chunks().flatten().to_numpy() for name in ("links_of_piece", "links"))
        order = np.argsort(pairs["number"].to_numpy())
        sums, used = [], texts["pieces"].combine_chunks()
        bounds = np.append(0, np.cumsum(pc.list_value_length(used).to_numpy(zero_copy_only=False))).astype(np.int64)
        for name in ("best", "count"):
            of_link = pairs[name].cast(pa.int64()).to_numpy()[order][links]
            of_piece = np.diff(np.append(0, np.append(0, np.cumsum(of_link))[np.cumsum(sizes)]))
            sums.append(pa.array(Pieces([], used.flatten().to_numpy(), bounds).totals(of_piece)))
        return pa.table([texts[name] for name in RESULT[:-2]] + sums, names=RESULT)

    fields = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in RESULT)
    return aligned.groupBy("chunk").cogroup(scored.groupBy("at")).applyInArrow(total, fields)


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """Links between two public tokenizers over the stored documents."""
    tokenizers, folder = os.environ["TOKENIZER_DIR"], new_folder(spark, "token-links")
    aligned = align_tokenizers(read_table(spark, root, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(folder)
    return add_link_counts(spark.read.parquet(folder))
