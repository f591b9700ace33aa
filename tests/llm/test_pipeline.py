"""What each stage of the corpus pipeline keeps of small made-up documents."""

import os
import random

import pytest

import corpus_pipeline
from clickstream.llm import benchmark_leaks, language_id, repeated_passages

# Columns named like the operators' results must not disturb a stage.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept_text string, component_id long"


def words(seed, count):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("abcdefghij", k=5)) for _ in range(count))


@pytest.fixture()
def documents(spark):
    def make(texts, lang=None):
        rows = [(d, text, lang, "s", len(text or ""), "mine", "own", 5) for d, text in texts]
        return spark.createDataFrame(rows, COLUMNS)
    return make


def kept(stage, spark, docs, root=""):
    found = stage(spark, docs, root)
    assert found.columns == docs.columns and stage(spark, docs.limit(0), root).count() == 0
    rows = found.collect()
    assert {(r.source, r.score, r.kept_text, r.component_id) for r in rows} <= {("s", "mine", "own", 5)}
    return rows


def test_language_stage_names_languages_and_rejects_texts_without_letters(spark, documents):
    labelled = documents([(k, f"the word and other words {k}") for k in range(100, 120)], "en")
    docs = labelled.union(documents([(1, "other words"), (2, "12 ½ ² ①"), (3, None), (3, "the word"), (4, "")]))
    found = {(r.doc_id, r.lang) for r in kept(corpus_pipeline.known_language, spark, docs) if r.doc_id < 100}
    assert found == {(1, "en"), (3, "en")}
    assert language_id.words_of("x² ½ Ⅷ é_1") == ["x", "é"]


def test_near_duplicate_stage_keeps_one_row_per_group_and_document(spark, documents):
    text = words(1, 60)
    docs = documents([(5, text), (2, text), (7, text + " more"), (8, words(2, 60)), (8, words(2, 60)), (9, None), (None, "a"), (None, "a")])
    found = sorted(str(r.doc_id) for r in kept(corpus_pipeline.first_of_near_duplicates, spark, docs))
    assert found == ["2", "8", "9", "None", "None"]


def test_passage_stage_cuts_what_earlier_documents_hold(spark, documents):
    shared = words(3, 20)
    docs = documents([(1, shared), (2, f"start {shared} end"), (3, shared), (4, None)])
    found = {r.doc_id: (r.text, r.n_chars) for r in kept(corpus_pipeline.without_repeated_passages, spark, docs)}
    assert found == {1: (shared, len(shared)), 2: ("start end", 9), 4: (None, 0)}
    replaced = repeated_passages.remove_repeats(docs)
    assert replaced.columns.count("kept_text") == 1 and replaced.where("doc_id = 3").first().kept_text == ""


def test_leak_stage_drops_documents_with_benchmark_passages(spark, documents, scratch):
    item = words(4, 20)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents([(1, f"so {item}"), (2, words(5, 40)), (3, None)])
    assert {r.doc_id for r in kept(corpus_pipeline.without_benchmark_leaks, spark, docs, scratch)} == {2, 3}


def test_leaks_in_repeated_words_are_found_quickly(spark):
    documents = spark.createDataFrame([(1, "again " * 1000), (2, "again " * 5)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "again " * 400)], "item_id long, text string")
    assert [tuple(r) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()] == [(1, 0, 13)]


def test_all_stages_together(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
