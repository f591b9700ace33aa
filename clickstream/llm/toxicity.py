"""Toxicity of documents whose insults may be disguised.

A word written as ``l00ser``, ``!diot`` or ``i d i o t`` is taken for a plain
word that a noisy channel has garbled. Its possible originals form a lattice
of characters: look-alike signs stand for letters, repeated letters for one
or two, and separators between single letters for nothing. The Viterbi
algorithm finds the original that a character model, counted over the whole
corpus, and the channel's costs make likeliest. The restored words are then
scored with weights learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.language_id import held_out
from clickstream.llm.near_duplicates import band_keys, shingle_set
from clickstream.sources.tables import read_table

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SEPARATORS = " .-_*"
SYMBOLS = 64
SAMPLE_PER_LABEL = 2000
REMEMBERED_WORDS = 400_000

letter = re.compile(r"[^\W\d_]").search
look_alike = re.compile(r"[013456789@$!|+(*]").search
drawn_out = re.compile(r"([^\W\d_])\1\1|^[^\W_](?:[ .\-_*][^\W_]){2,}$").search
plain_end = re.compile(r"[^\w$@|+*]+|([$*+|@])\1{2,}").match
Batches = Iterable[pa.RecordBatch]


def disguised(word: str) -> bool:
    """Whether ``word`` mixes letters and look-alikes, repeats a letter or separates single ones."""
    return bool(letter(word) and look_alike(word) or drawn_out(word))


def without_plain_end(word: str) -> str:
    """``word`` without closing punctuation; the end is matched backwards, in time linear in its length."""
    end = plain_end(word[::-1])
    return word[:len(word) - end.end()] if end else word


def symbols(text: str) -> np.ndarray:
    """Character classes for the model: a to z, 37 classes of other letters, and 0 for all else."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    other = np.where(points >= 0xAA, 27 + points % 37, 0)
    return np.where((points >= 97) & (points <= 122), points - 96, other)


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probabilities of a character after two others, from all whole texts; (64, 64, 64)."""
    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                s = symbols("  ".join(["", *[(t or "").lower() for t in batch.column(0).slice(i, 500).to_pylist()], ""]))
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    rows = documents.select("text").mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SYMBOLS ** 3)
    for row in rows.collect():  # at most SYMBOLS ** 3 rows
        counts[row["trigram"]] = row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    shorter = counts.sum(axis=0) + 0.1
    smooth = counts + 5 * shorter / shorter.sum(axis=1, keepdims=True)
    return np.log(smooth / smooth.sum(axis=2, keepdims=True))


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """For each run of one character, what it may have been, with the channel's log-cost."""
    steps, spaced = [], bool(re.fullmatch(r"[^\W_](?:[ .\-_*][^\W_])+", word))
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        sign, times = run[1], len(run[0])
        if sign.isalpha():
            steps.append([(sign * k, -1.0 * (k != times)) for k in ({1, 2} if times > 2 else {1, times})])
        elif spaced and sign in SEPARATORS:
            steps.append([("", -0.5), (" ", -2.0)])
        else:
            originals = [(letter * k, -1.0 * k) for letter in LOOK_ALIKES.get(sign, "") for k in {1, min(times, 2)}]
            steps.append([*originals, (" ", -6.0 * times)])
    return steps


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest original of ``word``: Viterbi over its lattice, with the last two symbols as states.

    A path is a chain of its parts, so the time grows with the word's length only.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in [*lattice(word), [(" ", 0.0)]]:
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, parts) in paths.items():
            for original, cost in options:
                x, y, total = a, b, score + cost
                for s in symbols(original).tolist():
                    x, y, total = y, s, total + model[x, y, s]
                if total > following.get((x, y), (-np.inf, ""))[0]:
                    following[x, y] = total, (parts, original)
        paths = following
    chain, originals = max(paths.values(), key=lambda path: path[0])[1], []
    while chain:
        chain, original = chain
        originals.append(original)
    return "".join(reversed(originals)).strip()


def tokens_of(text: str | None) -> list[str]:
    """Words in lower case, and each run of three or more single characters as one more token.

    Longer runs give overlapping tokens of 20 characters each.
    """
    words = (text or "").lower().split()
    single = np.flatnonzero(np.fromiter(map(len, words), np.int64, len(words)) == 1)
    if len(single) > 2:
        for run in np.split(single, np.flatnonzero(np.diff(single) > 1) + 1):
            for i in range(0, max(1, len(run) - 10), 10) if len(run) > 2 else ():
                words.append(" ".join(words[k] for k in run[i:i + 20].tolist()))
    return words


class Restorer:
    """Restores tokens with one character model."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def features(self, token: str) -> set[str]:
        """What the token's restored words are known by: themselves, and the starts of longer ones."""
        text = without_plain_end(token).lstrip("\"'([{<¿¡")
        text = restore(text, self.model) if disguised(text) else text
        words = [w for part in text.split() for w in [part.strip(".,;:!?\"')]}>")] if len(w) > 2]
        return {f"{w}$" for w in words} | {w[:k] for w in words for k in (4, 5, 6) if len(w) >= k}


@dataclass
class Weights:
    """Evidence per feature, and how a document's evidence becomes a probability."""

    features: dict[str, float]
    slope: float = 0.0
    bias: float = -5.0

    def score(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.bias))))


def without_copies(samples: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """One of each group of near copies, whose words would else seem to prove something."""
    kept, taken = [], set()
    for label, text in samples:
        keys = set(band_keys(shingles).tolist()) if len(shingles := shingle_set(text, 2)) else {text}
        if taken.isdisjoint(keys):
            kept.append((label, text))
        taken |= keys
    return kept


def learn(samples: list[tuple[int, str]], restorer: Restorer, odds: float = 3.0) -> Weights:
    """Weights from (label, text): features at least e^``odds`` times as frequent in toxic documents.

    Chance must explain such a feature's counts so badly that not one is
    expected among all features by chance alone. A logistic curve over the evidence is then fitted by Newton's method.
    """
    samples, cache = without_copies(samples), {}
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    documents = []
    for label, text in samples:
        found = set().union(*[cache.get(t) or cache.setdefault(t, restorer.features(t)) for t in set(tokens_of(text))])
        seen[label].update(found)
        documents.append((label, found))
    sizes = [sum(label == k for label, _ in samples) + 1 for k in (0, 1)]
    share, least = sizes[1] / sum(sizes), np.log(len(seen[0] | seen[1]) + 1)
    weights = {}
    for feature, times in seen[1].items():
        clean = seen[0][feature]
        ratio = np.log((times + 0.1) / sizes[1]) - np.log((clean + 0.1) / sizes[0])
        surprise = times * np.log(times / (times + clean) / share)
        surprise += clean * np.log(clean / (times + clean) / (1 - share)) if clean else 0
        if ratio >= odds and surprise >= least:
            weights[feature] = float(ratio)
    result = Weights(weights)
    if min(sizes) == 1:
        return result
    x = np.log1p([sum(weights.get(f, 0.0) for f in found) for _, found in documents])
    rows, wanted = np.stack([x, np.ones_like(x)], axis=1), np.array([label for label, _ in documents])
    fit = np.array([1.0, -1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-rows @ fit))
        curve = rows.T @ (rows * (p * (1 - p))[:, None]) + 0.05 * np.eye(2)
        fit = fit + np.linalg.solve(curve, rows.T @ (wanted - p) - 0.05 * fit)
    result.slope, result.bias = map(float, fit)
    return result


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> list[tuple[int, str]]:
    """(toxic, text) of at most ``per_label`` documents of each label, none of them held out."""
    known = labels.select("doc_id", "toxic").where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).distinct()
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(order, "doc_id").limit(per_label).union(
        known.where("toxic = 1").orderBy(order, "doc_id").limit(per_label))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    return [(row["toxic"], row["text"]) for row in rows.orderBy("doc_id", "toxic", "text").collect()]


def score_toxicity(documents: DataFrame, model: np.ndarray, weights: Weights) -> DataFrame:
    """``doc_id, score`` for each row of ``doc_id, text``; null and empty texts have no evidence."""
    def score(batches: Batches) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(model), {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                tokens = set(tokens_of(text.as_py()))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for token in tokens.difference(known):
                    known[token] = [f for f in restorer.features(token) if f in weights.features]
                found = set().union(*filter(None, map(known.__getitem__, tokens)))
                scores.append(weights.score(sum(weights.features[f] for f in sorted(found))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every stored document, learned from the stored labels."""
    documents = read_table(spark, root, "documents")
    model = character_model(documents)
    weights = learn(labelled_sample(documents, read_table(spark, root, "labels")), Restorer(model))
    scored = score_toxicity(documents, model, weights)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
