"""Quality of documents, judged by which of two dictionaries compresses them better.

One zstandard dictionary is built from pieces of good labelled texts, one from
pieces of bad ones. A text is compressed with each, piece by piece, so that the
dictionary and not the text's own past does the work. The difference of the
compressed sizes, as a share of the text's size, is evidence of quality: junk
that looks like known junk takes fewer bytes with the bad dictionary, and text
that repeats itself gains from neither. A logistic curve, fitted to labelled
documents that gave no piece to a dictionary, turns evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clickstream.llm.language_id import held_out
from clickstream.sources.tables import read_table

#: At most so many documents of each label serve for the dictionaries, and as many for the curve.
DOCUMENTS_PER_LABEL = 2000
#: A dictionary is built from at most so many pieces of their texts, each of so many characters.
PIECES_PER_LABEL = 20_000
PIECE_CHARS = 400
DICTIONARY_BYTES = 400_000
COMPRESSED_AT_ONCE = 200
LEVEL = 3
#: Texts of fewer bytes than this are judged more by the labels' shares than by their own evidence.
SHORT = 100


def build_dictionary(pieces: list[bytes]) -> bytes | None:
    """Dictionary content for texts like ``pieces``; few pieces are the dictionary themselves, none give none."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to choose from
        return b"".join(pieces)[-DICTIONARY_BYTES:] or None


class Sizer:
    """Compressed sizes under one dictionary."""

    def __init__(self, dictionary: bytes):
        known = zstandard.ZstdCompressionDict(dictionary)
        known.precompute_compress(level=LEVEL)
        self.compress = zstandard.ZstdCompressor(
            dict_data=known, level=LEVEL, write_content_size=False, write_dict_id=False).compress

    def size(self, data: bytes) -> int:
        """Bytes that all pieces of ``data`` take, each compressed by itself."""
        return sum(len(self.compress(data[i:i + COMPRESSED_AT_ONCE])) for i in range(0, len(data), COMPRESSED_AT_ONCE))


@dataclass
class QualityModel:
    """The dictionaries of bad and good text, and the curve's weights for evidence, shortness and a constant."""

    dictionaries: tuple[bytes | None, bytes | None]
    curve: np.ndarray = field(default_factory=lambda: np.zeros(3))


def gather_evidence(documents: DataFrame, model: QualityModel, *carried: str) -> DataFrame:
    """The ``carried`` columns of each row of ``text``, with ``evidence``: what the curve weighs."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = (Sizer(d).size if d else len for d in model.dictionaries)
        comparable = None not in model.dictionaries
        for batch in batches:
            rows = []
            for text in batch.column(len(carried)):
                data = (text.as_py() or "").encode()
                gain = bad(data) - good(data) if comparable else 0
                rows.append([gain / (len(data) + SHORT), SHORT / (len(data) + SHORT), 1.0])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))],
                                             names=[*carried, "evidence"])

    chosen = documents.select(*carried, "text")
    schema = chosen.drop("text").schema.add("evidence", ArrayType(DoubleType()))
    return chosen.mapInArrow(weigh, schema)


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton's method, slightly drawn to zero."""
    weights, draw = np.zeros(evidence.shape[1]), np.diag([1e-4, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (labels - p) - draw @ weights
        weights = weights + np.linalg.solve(evidence.T @ (evidence * (p * (1 - p))[:, None]) + draw, slope)
    return weights


def _first(rows: DataFrame, limit: int, *keys: str | Column) -> DataFrame:
    """At most ``limit`` rows of each label, chosen by a hash of ``keys``."""
    order = F.xxhash64(*keys)
    return rows.where("quality = 0").orderBy(order, *keys).limit(limit).union(
        rows.where("quality = 1").orderBy(order, *keys).limit(limit))


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the labelled documents that are not held out.

    Two thirds of them may give pieces to the dictionaries, the others serve to
    fit the curve, so no document does both. Without text for both labels every score is the same.
    """
    known = labels.select("doc_id", "quality").where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).distinct()
    for_curve = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 3
    texts = documents.select("doc_id", "text").where("text <> ''")

    def sample(ids: DataFrame) -> DataFrame:
        return texts.join(F.broadcast(_first(ids, DOCUMENTS_PER_LABEL, "doc_id")), "doc_id")

    starts = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_CHARS)))
    pieces = (sample(known.where(~for_curve)).select("doc_id", "quality", "text", starts.alias("start"))
              .select("doc_id", "quality", "start", F.substring("text", F.col("start"), F.lit(PIECE_CHARS)).alias("piece")))
    rows = sorted(_first(pieces, PIECES_PER_LABEL, "doc_id", "start", "piece").collect())
    model = QualityModel(tuple(build_dictionary([r["piece"].encode() for r in rows if r["quality"] == k]) for k in (0, 1)))
    seen = gather_evidence(sample(known.where(for_curve)), model, "quality").collect()
    if seen:
        model.curve = fit_curve(np.array([r["evidence"] for r in seen]), np.array([r["quality"] for r in seen]))
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``doc_id, text``: how likely the text is good.

    Null and empty texts get the score of a text without evidence. Equal texts
    get equal scores, and other columns are not read.
    """
    curve = [F.lit(float(w)) for w in model.curve]
    total = sum((F.col("evidence")[k] * w for k, w in enumerate(curve)), F.lit(0.0))
    return gather_evidence(documents, model, "doc_id").select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The quality of every stored document, learned from the stored labels."""
    documents = read_table(spark, root, "documents")
    scored = score_quality(documents, learn_quality(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
