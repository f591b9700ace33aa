"""Language of documents, from a small recurrent network over bytes.

A gated recurrent network reads every word's bytes in both directions and
labels each position with language probabilities; a document's probability is
the mean over all its positions. Words are runs of letters in lower case. The
network sees one word at a time, so each distinct word is labelled once per
task however often it occurs.

It is trained with numpy, by backpropagation through time, on a bounded
sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickstream.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 300
SAMPLING_TASKS = 256
HIDDEN = 16
SEGMENT_BYTES = 48
REMEMBERED_WORDS = 200_000

#: Runs of letters, and of numbers such as ½, ² and Ⅷ, which patterns take for word characters.
_runs = re.compile(r"[^\W\d_]+").findall


def letters(text: str) -> list[str]:
    """The runs of letters in ``text``."""
    runs = _runs(text)
    if "".join(runs).isalpha():
        return runs
    return "".join([c if c.isalpha() else " " for c in " ".join(runs)]).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(steps, words) byte values, zero after a word's end, and the words' lengths."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
    return data.reshape(len(words), width).T, sizes


def reversed_words(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``data`` with the first ``sizes`` steps of each column in reverse."""
    steps = np.arange(len(data))[:, None]
    source = np.where(steps < sizes, sizes - 1 - steps, steps)
    return np.take_along_axis(data, source.reshape(source.shape + (1,) * (data.ndim - 2)), axis=0)


class Direction:
    """One direction's gated recurrent layer; the gates are update, reset and candidate."""

    def __init__(self, random: np.random.Generator, hidden: int):
        self.weights = {"input": random.normal(0, 0.1, (256, 3 * hidden)).astype(np.float32),
                        "state": (random.normal(0, 1, (hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32)}

    def forward(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states after each step; ``trace`` collects what ``backward`` needs."""
        state = self.weights["state"]
        size = len(state)
        h, out = np.zeros((data.shape[1], size), np.float32), np.empty((*data.shape, size), np.float32)
        for t, values in enumerate(data):
            given, carried = self.weights["input"][values], h @ state
            gates = _sigmoid(given[:, :2 * size] + carried[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * carried[:, 2 * size:])
            if trace is not None:
                trace.append((h, update, reset, new, carried[:, 2 * size:]))
            h = out[t] = new + update * (h - new)
        return out

    def backward(self, data: np.ndarray, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights, given those of every step's hidden state."""
        grads = {"state": np.zeros_like(self.weights["state"])}
        later, d_input = np.zeros_like(slope[0]), []
        for t in range(len(data) - 1, -1, -1):
            before, update, reset, new, carried = trace[t]
            dh = slope[t] + later
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (before - new) * update * (1 - update)
            d_reset = d_new * carried * reset * (1 - reset)
            d_input.append(np.concatenate([d_update, d_reset, d_new], axis=1))
            d_state = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grads["state"] += before.T @ d_state
            later = dh * update + d_state @ self.weights["state"].T
        grads["input"] = np.eye(256, dtype=np.float32)[data[::-1].ravel()].T @ np.concatenate(d_input)
        return grads


class LanguageModel:
    """The two directions and the labels' output layer."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.directions = Direction(random, hidden), Direction(random, hidden)
        self.output = {"weight": np.zeros((2 * hidden, len(languages)), np.float32),
                       "bias": np.zeros(len(languages), np.float32)}

    def _states(self, data: np.ndarray, sizes: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        ahead, back = self.directions
        backward = reversed_words(back.forward(reversed_words(data, sizes), traces[1]), sizes)
        return np.concatenate([ahead.forward(data, traces[0]), backward], axis=2)

    def _labels(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.output["weight"] + self.output["bias"]
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True)

    def word_totals(self, words: list[bytes]) -> np.ndarray:
        """Each word's language probabilities, added up over its positions."""
        data, sizes = padded(words)
        labels = self._labels(self._states(data, sizes))
        return (labels * (np.arange(len(data))[:, None] < sizes)[:, :, None]).sum(axis=0)

    def gradients(self, words: list[bytes], wanted: np.ndarray) -> list[tuple[dict, dict]]:
        """(weights, gradients) of each layer for the mean cross entropy over all positions."""
        data, sizes = padded(words)
        traces: tuple[list, list] = ([], [])
        states = self._states(data, sizes, traces)
        slope = self._labels(states)
        slope[:, np.arange(len(words)), wanted] -= 1
        slope *= (np.arange(len(data))[:, None] < sizes)[:, :, None] / np.float32(sizes.sum())
        below = slope @ self.output["weight"].T
        half = below.shape[2] // 2
        ahead, back = self.directions
        return [(self.output, {"weight": np.tensordot(states, slope, ((0, 1), (0, 1))), "bias": slope.sum(axis=(0, 1))}),
                (ahead.weights, ahead.backward(data, traces[0], below[:, :, :half])),
                (back.weights, back.backward(reversed_words(data, sizes), traces[1], reversed_words(below[:, :, half:], sizes)))]


def words_of(text: str | None) -> list[str]:
    return letters((text or "").lower())


def segments(word: str) -> list[bytes]:
    """The word's bytes, in parts if it is very long."""
    data = word.encode()
    return [data[i:i + SEGMENT_BYTES] for i in range(0, len(data), SEGMENT_BYTES)]


def train(samples: list[tuple[str, str]], steps: int = 500, batch: int = 128, rate: float = 0.01) -> LanguageModel:
    """A model of the languages in ``samples`` of (language, text), each language weighing the same."""
    languages = sorted({language for language, _ in samples})
    counts = [Counter(part for name, text in samples if name == language for word in words_of(text) for part in segments(word))
              for language in languages]
    model, random = LanguageModel(languages), np.random.default_rng(3)
    pools = [(list(c), np.cumsum(list(c.values())) / c.total()) for c in counts]
    moments: dict[tuple[int, str], list] = {}
    for step in range(1, steps + 1):
        wanted = random.integers(0, len(languages), batch)
        words = [pools[k][0][np.searchsorted(pools[k][1], x)] for k, x in zip(wanted.tolist(), random.random(batch) * 0.999999)]
        for layer, (weights, gradients) in enumerate(model.gradients(words, wanted)):
            for name, slope in gradients.items():  # Adam
                mean, square = moments.setdefault((layer, name), [np.zeros_like(slope), np.zeros_like(slope)])
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                weights[name] -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model


class Labeler:
    """Labels texts with one model, remembering a bounded number of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.totals = np.zeros((0, len(model.languages)), np.float32)

    def _learn(self, words: list[str]) -> None:
        parts = [(i, part) for i, word in enumerate(words) for part in segments(word)]
        parts.sort(key=lambda x: len(x[1]))
        found = np.zeros((len(words), len(self.model.languages)), np.float32)
        for i in range(0, len(parts), 4096):
            group = parts[i:i + 4096]
            np.add.at(found, [k for k, _ in group], self.model.word_totals([p for _, p in group]))
        self.places.update(zip(words, range(len(self.totals), len(self.totals) + len(words))))
        self.totals = np.concatenate([self.totals, found])

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, probability) of each text; ``UNDETERMINED`` and 0 where it has no letter."""
        split = [words_of(text) for text in texts]
        new = set().union(*split).difference(self.places)
        if len(self.places) + len(new) > REMEMBERED_WORDS:
            self.places, self.totals = {}, self.totals[:0]
            new = set().union(*split)
        if new:
            self._learn(list(new))
        out = []
        for words in split:
            total = self.totals[[self.places[w] for w in words]].sum(axis=0, dtype=np.float64) if words else np.zeros(1)
            best = int(total.argmax())
            out.append((self.model.languages[best], float(total[best] / total.sum())) if words else (UNDETERMINED, 0.0))
        return out


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """(language, text) of at most ``per_language`` documents of each language, none of them held out.

    Every input task offers its first ones; ``SAMPLING_TASKS`` tasks per
    language reduce these before the last choice, so none of them reads much.
    """
    def first(rows: DataFrame, *groups: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.xxhash64("doc_id"), "doc_id"))
        return rows.withColumn("place", place).where(F.col("place") <= per_language)

    usable = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    offered = usable.select("doc_id", "lang", "text", (F.spark_partition_id() % SAMPLING_TASKS).alias("part"))
    rows = first(first(offered, "lang", "part"), "lang").select("lang", "text", "place")
    return [(row["lang"], row["text"]) for row in rows.orderBy("lang", "place").collect()]


def predict_languages(documents: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred, score`` and the columns ``keep`` for each row with a ``text``.

    Texts that are null or have no letter are ``UNDETERMINED`` with score 0;
    so is every text if there is no model, for want of labelled documents.
    """
    chosen = documents.select(*dict.fromkeys([*keep, "text"]))
    place = chosen.columns.index("text")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeler = Labeler(model) if model else None
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                some = batch.slice(i, 1000)
                found = labeler.label(some.column(place).to_pylist()) if labeler else [(UNDETERMINED, 0.0)] * some.num_rows
                yield pa.RecordBatch.from_arrays([*some.columns[:len(keep)], pa.array([f[0] for f in found], pa.string()),
                                                  pa.array([f[1] for f in found], pa.float64())],
                                                 names=[*keep, "lang_pred", "score"])

    schema = StructType([*chosen.schema.fields[:len(keep)], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return chosen.mapInArrow(predict, schema)


def trained_on(documents: DataFrame) -> LanguageModel | None:
    """A model of the documents' own labels, or none if none is labelled."""
    samples = labelled_sample(documents)
    return train(samples) if samples else None


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every stored document."""
    documents = read_table(spark, root, "documents")
    found = predict_languages(documents, trained_on(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
