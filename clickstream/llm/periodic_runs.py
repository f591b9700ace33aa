"""Stretches of text that repeat with a fixed period, and texts without the repeats.

A run is a stretch of consecutive words with smallest period ``q`` that is at
least ``PERIODS`` periods and ``SHORTEST`` words long and that no neighbouring
word extends. Such a run holds a dyadic block, one that starts at a multiple
of its length ``b``, with ``b / 2 <= q < b``. Within a window of less than
twice its length, the block's occurrences form one arithmetic progression
whose difference is the block's period. So the nearest occurrence on either
side of a block gives the only period to try.

The texts of a batch are searched together as one sequence of word numbers.
Ranks of all factors of 1, 2, 4, ... words, found by doubling, sort the
suffixes. The occurrences of a block are then a range of the suffix array, and
a wavelet tree over that array finds the range's next position after or before
the block. The same ranks tell how far a period extends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 6
PERIODS = 4
#: Texts are searched together up to so many words; a longer text by itself.
WORDS_AT_ONCE = 100_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("strongest", RUN), ("kept_text", pa.string())])


class Factors:
    """Ranks of all factors whose length is a power of two, and the suffix array they lead to.

    A factor's rank is the start of its range in ``order``, the suffix array.
    """

    def __init__(self, numbers: np.ndarray, longest: int):
        size = len(numbers)
        self.order = np.argsort(numbers, kind="stable")
        self.ranks: list[np.ndarray] = []
        slots, keys, rank = np.arange(size), numbers[self.order], np.full(size + 1, -1)
        while True:
            new = np.append(True, keys[1:] != keys[:-1])
            starts = np.maximum.accumulate(np.where(new, slots, 0))
            rank[self.order[slots]] = starts
            self.ranks.append(rank)
            length = 1 << (len(self.ranks) - 1)
            crowded = ~(new & np.append(new[1:], True))
            slots = slots[crowded]
            if not len(slots) or 2 * length > longest:
                return
            rank = rank.copy()
            places = self.order[slots]
            keys = rank[places] * (size + 1) + rank[np.minimum(places + length, size)] + 1
            sort = np.argsort(keys, kind="stable")
            keys, self.order[slots] = keys[sort], places[sort]

    def common(self, left: np.ndarray, right: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words agree from ``left`` and ``right`` on or, if not ``ahead``, before them."""
        length, top = np.zeros(len(left), np.int64), len(self.ranks) - 1
        for k in range(top, -1, -1):
            rank, step = self.ranks[k], 1 << k
            while True:
                if ahead:
                    a, b = left + length, right + length
                    same = rank[a] == rank[b]
                else:
                    a, b = left - length - step, right - length - step
                    same = (a >= 0) & (rank[a] == rank[b])
                length += step * same
                if k < top or not same.any():
                    break
        return length


class WaveletTree:
    """Order statistics of any range of an array of positions."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(len(values)).bit_length() - 1, -1, -1):
            low = (values >> bit) & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(low, dtype=np.int32))))
            values = np.concatenate([values[low], values[~low]])

    def below(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The number of smaller positions than ``value`` in each range."""
        count = np.zeros(len(value), np.int64)
        for bit, zeros in self.levels:
            a, b, high = zeros[start], zeros[end], (value >> bit) & 1 == 1
            count += np.where(high, b - a, 0)
            start, end = np.where(high, zeros[-1] + start - a, a), np.where(high, zeros[-1] + end - b, b)
        return count

    def smallest(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The position with ``k`` smaller ones in each range."""
        value = np.zeros(len(k), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[start], zeros[end]
            high = k >= b - a
            k, value = np.where(high, k - (b - a), k), value | (high.astype(np.int64) << bit)
            start, end = np.where(high, zeros[-1] + start - a, a), np.where(high, zeros[-1] + end - b, b)
        return value


def find_runs(numbers: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of each run, by start, then period.

    ``numbers`` must end with a value that it holds only once, as must each of
    the texts it joins; ``longest`` is the length of the longest text.
    """
    factors, pairs = Factors(numbers, longest), []
    tree = WaveletTree(factors.order)
    for k, rank in enumerate(factors.ranks[1:], 1):
        block = 1 << k
        at = np.arange(0, len(numbers) - block + 1, block)
        sizes = np.bincount(rank[:-1], minlength=len(numbers))
        at = at[sizes[rank[at]] > 1]
        start = rank[at]
        end = start + sizes[start]
        before = tree.below(start, end, at)
        for found, nearest in ((before + 1 < end - start, before + 1), (before > 0, before - 1)):
            other = tree.smallest(start[found], end[found], nearest[found])
            gap = np.abs(other - at[found])
            near = (2 * gap >= block) & (gap < block)
            pairs.append(np.stack([np.minimum(other, at[found])[near], gap[near]]))
    left, period = np.unique(np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1), axis=1)
    start = left - factors.common(left, left + period, ahead=False)
    length = left + period + factors.common(left, left + period, ahead=True) - start
    long = length >= np.maximum(SHORTEST, PERIODS * period)
    return np.unique(np.stack([start, period, length])[:, long], axis=1)[[0, 2, 1]].T


def runs_of_texts(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each text, given as words: its runs, and which of its words are in a run after its first period."""
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    known: dict[bytes, int] = {}
    numbers = np.zeros(int(sizes.sum()) + len(texts), np.int64)
    for start, size, words in zip(starts.tolist(), sizes.tolist(), texts):
        numbers[start:start + size] = [known.setdefault(word, len(known)) for word in words]
    numbers[starts + sizes] = len(known) + np.arange(len(texts))
    runs = find_runs(numbers, int(sizes.max()))
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    owners = np.searchsorted(runs[:, 0], starts)
    runs[:, 0] -= starts[np.searchsorted(starts, runs[:, 0], "right") - 1]
    return np.split(runs, owners[1:]), [repeated[a:a + n] for a, n in zip(starts.tolist(), sizes.tolist())]


def _groups(sizes: list[int]) -> Iterator[slice]:
    """Consecutive texts of up to ``WORDS_AT_ONCE`` words together."""
    first, held = 0, 0
    for i, size in enumerate(sizes):
        if i > first and held + size > WORDS_AT_ONCE:
            yield slice(first, i)
            first, held = i, 0
        held += size
    if sizes:
        yield slice(first, len(sizes))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, strongest, kept_text`` for each row of ``doc_id, text``; other columns are not read.

    Words end at a space or at a control from tab to carriage return. ``runs``
    are in order of start, then period; ``strongest`` has the most periods, the
    first of equals, and is null without runs. ``kept_text`` has the words that
    no run holds after its first period, joined by one space. Null and empty
    texts have no run and an empty ``kept_text``. Each row is judged by itself,
    so repeated rows give equal results.
    """
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_pylist()
            for some in _groups([size // 4 for size in sizes]):
                ids, texts = (batch.column(c).slice(some.start, some.stop - some.start) for c in (0, 1))
                words = [(text or "").encode().split() for text in texts.to_pylist()]
                runs, strongest, kept = [], [], []
                for mine, found, repeated in zip(words, *runs_of_texts(words)):
                    spans = [dict(zip(("start", "length", "period"), run)) for run in found.tolist()]
                    runs.append(spans)
                    strongest.append(max(spans, key=lambda run: Fraction(run["length"], run["period"]), default=None))
                    kept.append(b" ".join([mine[i] for i in np.flatnonzero(~repeated)] if spans else mine).decode())
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs, SCHEMA.field(1).type), pa.array(strongest, RUN),
                                                  pa.array(kept, pa.string())], schema=SCHEMA)

    run = "struct<start: long, length: long, period: long>"
    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id long, runs array<{run}>, strongest {run}, kept_text string")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Per document: the number of its runs, its strongest one, and digests of all runs and of the kept words."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
