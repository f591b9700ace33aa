"""Passages that an earlier document already holds, removed word by word.

A word goes if it lies in a window of ``WINDOW`` words whose sequence also
starts in a document with a smaller id. Hashing every window of a corpus is
costly, so repeats are first sought by shorter anchors, and only at the
places whose number modulo ``PERIOD`` is in ``COVER``. Any two numbers can be
moved into that difference cover by one common shift below ``PERIOD``, so two
equal windows always share an anchor at a covered place of both. Around the
anchors that several documents share, whole windows are hashed and compared.

Windows are judged on the input. Copies of a whole text are settled first, by
the text's hash. Anchors and windows that repeat within a batch are combined
before the shuffle, so a passage in a third of all documents sends one row per
batch to its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickstream.sources.tables import read_table

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
BATCH_DOCUMENTS = 2000

KEYS = pa.schema([("key", pa.int64()), ("check", pa.int32()), ("doc_id", pa.int64()), ("known", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("hash", pa.int64())])
Batches = Iterable[pa.RecordBatch]


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than space and the five controls from tab to carriage return."""
    return (text or "").encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash for every run of ``size`` words, by where it starts; none if there are fewer words."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out *= np.uint64(factor)
        out += hashes[i:i + count]
    return out ^ (out >> np.uint64(32))


def covered(places: int) -> np.ndarray:
    """Which of the first ``places`` places are in the difference cover."""
    return np.isin(np.arange(places) % PERIOD, COVER)


def combined(keys: np.ndarray, checks: np.ndarray, doc_ids: np.ndarray, first_is_known: bool) -> pa.RecordBatch:
    """Rows to compare between batches, and rows that this batch already settles.

    Of rows with one key, only that of the smallest document is compared with
    other batches. The others are settled (``known`` holds their key, and
    they are spread by a mixed one); so is the first itself, if
    ``first_is_known`` and others follow it.
    """
    order = np.lexsort((doc_ids, checks, keys))
    keys, checks, doc_ids = keys[order], checks[order], doc_ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    starts = np.flatnonzero(new)
    first = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    settled = doc_ids > doc_ids[first]
    if first_is_known:
        sizes = np.add.reduceat(settled, starts) if len(starts) else starts
        settled = settled | (new & (np.repeat(sizes, np.diff(np.append(starts, len(keys)))) > 0))
    known = np.flatnonzero(settled)
    spread = keys[known] ^ (doc_ids[known] * np.int64(0x5851F42D4C957F2D))
    sent = np.concatenate([keys[starts], spread])
    return pa.RecordBatch.from_arrays([
        pa.array(sent), pa.array(np.concatenate([checks[starts], np.zeros(len(known), np.int32)])),
        pa.array(np.concatenate([doc_ids[starts], doc_ids[known]])),
        pa.array(np.concatenate([np.zeros(len(starts), np.int64), keys[known]]),
                 mask=np.arange(len(sent)) < len(starts))], schema=KEYS)


def keyed(batches: Batches, hashes_of: Callable[[dict], tuple[np.ndarray, np.ndarray]],
          first_is_known: bool) -> Iterator[pa.RecordBatch]:
    """``combined`` rows of the key hashes that ``hashes_of`` gives for each document."""
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_DOCUMENTS):
            rows = [row for row in batch.slice(i, BATCH_DOCUMENTS).to_pylist() if row["doc_id"] is not None]
            found = [hashes_of(row) for row in rows]
            sizes = [len(keys) for keys, _ in found]
            if sum(sizes):
                yield combined(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]),
                               np.repeat(np.array([row["doc_id"] for row in rows], np.int64), sizes), first_is_known)


def anchors_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a document at covered places."""
    hashes = run_hashes(word_hashes(words_of(row["text"])), ANCHOR)
    keys = np.unique(hashes[covered(len(hashes))]).view(np.int64)
    return keys, np.zeros(len(keys), np.int32)


def windows_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of a document that hold one of its shared ``anchors`` at a covered place."""
    hashes = word_hashes(words_of(row["text"] if row["anchors"] else None))
    anchors = run_hashes(hashes, ANCHOR)
    shared = covered(len(anchors)) & np.isin(anchors.view(np.int64), row["anchors"] or [])
    total = np.concatenate([[0], np.cumsum(shared)])
    near = np.flatnonzero(total[PERIOD:] > total[:-PERIOD])
    keys, places = np.unique(run_hashes(hashes, WINDOW).view(np.int64)[near], return_index=True)
    checks = run_hashes(hashes, WINDOW, 0xD6E8FEB86659FD93)[near][places]
    return keys, (checks >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shared_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: settled rows, and those whose key another row has too."""
    before, waiting = None, None
    for batch in batches:
        if batch.num_rows:
            if waiting is not None:
                yield _shared(before, waiting, batch.column(0)[0].as_py())
                before = waiting.column(0)[-1].as_py()
            waiting = batch
    if waiting is not None:
        yield _shared(before, waiting, None)


def _shared(before: int | None, batch: pa.RecordBatch, after: int | None) -> pa.RecordBatch:
    keys = batch.column(0).to_numpy()
    same = keys[1:] == keys[:-1]
    repeated = np.concatenate([[keys[0] == before], same]) | np.concatenate([same, [keys[-1] == after]])
    return _found(batch, keys, repeated)


def _found(batch: pa.RecordBatch, keys: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
    known = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
    hashes = np.where(known, batch.column(3).fill_null(0).to_numpy(), keys)
    keep = known | wanted
    return pa.RecordBatch.from_arrays([pa.array(batch.column(2).to_numpy()[keep]), pa.array(hashes[keep])], schema=FOUND)


def later_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, check and document: settled rows, and those after a smaller document's."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, checks, doc_ids = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
        first = doc_ids[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
        if last and last[:2] == (keys[0], checks[0]):
            first[:np.flatnonzero(np.append(new[1:], True))[0] + 1] = last[2]
        last = keys[-1], checks[-1], first[-1]
        yield _found(batch, keys, doc_ids > first)


def without_windows(text: str | None, removed: list[int] | None, whole: bool) -> tuple[str, int, int]:
    """(words left, joined by a space; number of words; number removed) for the ``removed`` windows' hashes.

    ``whole`` removes every word that lies in any window.
    """
    words = words_of(text)
    if len(words) < WINDOW or not (whole or removed):
        return b" ".join(words).decode(), len(words), 0
    if whole:
        return "", len(words), len(words)
    gone = np.isin(run_hashes(word_hashes(words), WINDOW).view(np.int64), removed)
    total = np.concatenate([np.zeros(WINDOW, np.int64), np.cumsum(gone), np.full(WINDOW - 1, gone.sum())])
    kept = total[WINDOW:] == total[:-WINDOW]
    return b" ".join(compress(words, kept.tolist())).decode(), len(words), int(len(words) - kept.sum())


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Add ``kept_text, n_words, n_removed`` to the rows of ``documents`` (``doc_id, text`` and any others).

    Null and empty texts have no words. Rows that share a ``doc_id`` don't
    count against each other; those without one stay whole. The added columns
    replace any that already have their names.
    """
    results = ("kept_text", "n_words", "n_removed")
    documents = documents.drop(*results)
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("int")
    rows = documents.select("doc_id", "text", rest.alias("rest"), F.xxhash64("text").alias("digest"))
    marks = rows.select("doc_id", "digest", F.xxhash64(F.lit(1), "text").alias("check")).where("text is not null")
    first = (marks.groupBy("digest", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("last > first").select(F.col("digest").alias("d"), F.col("check").alias("c"), "first"))
    copies = (marks.join(first, (F.col("digest") == F.col("d")) & (F.col("check") == F.col("c"))).where("doc_id > first")
              .groupBy(F.col("doc_id").alias("copy_id")).agg(F.collect_set("digest").alias("copied")))
    is_copy = F.coalesce(F.array_contains("copied", F.col("digest")), F.lit(False))
    by_id = lambda found: rows.join(found, F.col("doc_id") == F.col("copy_id"), "left")

    # These joins keep all rows and columns of the documents, so that one shuffle of the texts serves them all.
    originals = by_id(copies).where(~is_copy)
    kinds = "key long, check int, doc_id long, known long"
    anchors = originals.select("doc_id", "text", "rest", "digest").mapInArrow(lambda b: keyed(b, anchors_of, True), kinds)
    shared = anchors.repartition("key").sortWithinPartitions("key").mapInArrow(shared_keys, "doc_id long, hash long")
    near = shared.groupBy(F.col("doc_id").alias("copy_id")).agg(F.collect_list("hash").alias("anchors"))
    windows = (by_id(near).select("doc_id", "text", "rest", "digest", "anchors")
               .mapInArrow(lambda b: keyed(b, windows_of, False), kinds))
    later = (windows.repartition("key").sortWithinPartitions("key", "check", "doc_id")
             .mapInArrow(later_keys, "doc_id long, hash long"))
    removed = later.groupBy(F.col("doc_id").alias("copy_id")).agg(F.collect_list("hash").alias("removed"))
    found = removed.join(copies, "copy_id", "full")

    def clean(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone, whole = (batch.column(batch.schema.get_field_index(n)).to_pylist() for n in ("text", "removed", "whole"))
            kept, words, dropped = zip(*map(without_windows, texts, gone, whole)) if texts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(dropped, pa.int64())],
                names=["doc_id", "text", "rest", "kept_text", "n_words", "n_removed"])

    cleaned = by_id(found).select("doc_id", "text", "rest", "digest", "removed", is_copy.alias("whole")).mapInArrow(
        clean, f"doc_id long, text string, rest {rows.schema['rest'].dataType.simpleString()}, "
               "kept_text string, n_words long, n_removed long")
    columns = [F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in documents.columns]
    return cleaned.select(*columns, *results)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each stored document once passages of earlier ones are removed."""
    cleaned = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
