"""From stored documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, dataset root) and returns what it keeps, with
the columns of ``documents``; the last one returns packed pieces. ``run``
writes every stage's result and reads it back for the next, so a lost
executor costs at most a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm import benchmark_leaks, language_id, near_duplicates, repeated_passages, sequence_packing
from clickstream.sources.storage import ensure_checkpoint_dir, new_folder
from clickstream.sources.tables import read_table


def with_others_packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, others``, so that no other column's name clashes with one that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def unpacked(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The ``columns`` that ``with_others_packed`` packed, some of them ``changed``."""
    return docs.select(*[changed.get(c, F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c)).alias(c)
                         for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in a language; those whose text is null, empty or without any letter go.

    A document without ``lang`` gets the language that the model finds. Without
    labels to learn from there is no model, and such documents stay as they
    are. Each row is judged by itself, so repeated rows stay.
    """
    model = language_id.trained_on(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_languages(with_others_packed(docs), model, keep=("doc_id", "text", "others"))
    return unpacked(found.where(F.col("lang_pred") != language_id.UNDETERMINED), docs.columns,
                    lang=F.coalesce("others.lang", "lang_pred"))


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of those that share a ``doc_id``; rows without one all stay."""
    ensure_checkpoint_dir(docs.sparkSession)
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words: the one with the smallest ``doc_id``.

    Of rows that share a ``doc_id`` one stays. Documents without words are like no other and stay.
    """
    dropped = near_duplicates.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return one_row_per_document(docs.join(dropped, "doc_id", "left_anti").select(docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which nothing is left go.

    Null and empty texts hold no passage and stay as they are.
    """
    cleaned = repeated_passages.remove_repeats(with_others_packed(docs))
    changed = F.col("n_removed") > 0
    return unpacked(cleaned.where(~changed | (F.col("kept_text") != "")), docs.columns,
                    text=F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
                    n_chars=F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("others.n_chars")))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces, placed in sequences of 1,024 tokens; a null or empty text is one end token."""
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", first_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_leaks", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    folder, docs = new_folder(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
