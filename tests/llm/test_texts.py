"""Operators on documents against brute force, on small made-up texts."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from clickstream.llm import benchmark_leaks, language_id, near_duplicates, repeated_passages, toxicity

DOCUMENTS = "doc_id long, text string"


def prose(seed: int, words: int) -> list[str]:
    choose = random.Random(seed)
    return ["".join(choose.choices("abcdefghij", k=5)) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, shared passages, ties, empty, null, blank and long ones, and a repeated row."""
    a, b = prose(1, 60), prose(2, 60)
    near = [*a[:59], "changed"]
    return [(1, " ".join(a)), (2, " ".join(a)), (3, "\n".join(near)), (4, " ".join(b[:20] + a[10:40] + b[20:])),
            (5, None), (6, ""), (7, " \t "), (8, "one"), (9, "One"), (10, " ".join(b * 40)), (10, " ".join(b * 40)),
            (11, " ".join(a[:12])), (-3, " ".join(a[20:33])), (12, " ".join(a + b)), (13, "é ß " * 20)]


def expected_without_repeats(rows):
    first, split = {}, [(d, (t or "").encode().split()) for d, t in rows]
    for d, words in split:
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            first[key] = min(d, first.get(key, d))
    out = []
    for d, words in split:
        gone = {k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < d for k in range(i, i + 13)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((d, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_repeats_are_removed_as_by_brute_force(spark, rows):
    cleaned = repeated_passages.remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()
    got = sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in cleaned)
    assert got == expected_without_repeats(rows)


def test_repeats_keep_other_columns_and_rows_without_id(spark):
    text = " ".join(prose(4, 30))
    frame = spark.createDataFrame([(1, text, 7, "x"), (None, text, 8, None)], DOCUMENTS + ", hash int, anchors string")
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(frame).collect()}
    assert (got[1].hash, got[1].anchors, got[None].hash, got[None].n_removed) == (7, "x", 8, 0)
    assert repeated_passages.remove_repeats(frame.limit(0)).count() == 0


def test_any_common_window_shares_a_covered_anchor():
    for i in range(repeated_passages.PERIOD):
        for j in range(repeated_passages.PERIOD):
            assert any((i + s) % 7 in repeated_passages.COVER and (j + s) % 7 in repeated_passages.COVER for s in range(7))


@pytest.mark.parametrize("words_each", [2, 5])
def test_near_duplicates_as_by_comparing_all_pairs(spark, rows, words_each):
    rows = sorted({d: t for d, t in rows}.items())
    sets = {d: near_duplicates.shingle_set(t, words_each) for d, t in rows}
    group = {d: d for d in sets}
    for _ in sets:
        for x in sets:
            for y in sets:
                if len(sets[x]) and len(sets[y]) and near_duplicates.similar(sets[x], sets[y], 80):
                    group[x] = group[y] = min(group[x], group[y])
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, DOCUMENTS), words_each).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in found)


def variants_of_one_text(count: int, original: int) -> list[tuple[int, str]]:
    """Made-up texts, each with eight other words than the text ``original``, so that they resemble only that one."""
    words, rows = prose(20, 200), []
    for i in range(count):
        changed = dict.fromkeys(random.Random(i).sample(range(200), 8) if i != original else [])
        rows.append((i, " ".join(f"v{i}w{k}" if k in changed else w for k, w in enumerate(words))))
    return rows


@pytest.mark.parametrize("block", [250, 20])
def test_variants_join_an_original_that_is_not_their_first(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    documents = spark.createDataFrame(variants_of_one_text(300, original=150), DOCUMENTS).coalesce(1)
    found = near_duplicates.group_near_duplicates(documents, words_each=2).collect()
    assert {r.component_id for r in found} == {0}


def test_variants_of_different_batches_join_their_original(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 60)
    try:
        found = near_duplicates.group_near_duplicates(
            spark.createDataFrame(variants_of_one_text(300, original=0), DOCUMENTS), words_each=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.component_id for r in found} == {0}


def test_blocks_are_compared_whole():
    # Made-up sets in a chain: each is similar only to the ones beside it.
    sets = [np.arange(10 * i, 10 * i + 100, dtype=np.uint64) for i in (3, 0, 2, 4, 1)]
    links = near_duplicates.joining_links(sets, np.arange(5), 80)
    assert len(links) == 4 and {x for link in links for x in link} == set(range(5))
    assert near_duplicates.joining_links(sets[:3], np.array([7, 3, 7]), 80) == []


def test_no_documents_have_no_near_duplicates(spark):
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_leaks_tolerate_two_substitutions_in_thirteen_words(spark):
    item = prose(9, 20)
    changed = [*item[:5], "other", *item[6:10], "words", *item[11:]]
    every_third = [w if i % 3 else "x" for i, w in enumerate(item)]
    noise = prose(10, 30)
    documents = spark.createDataFrame(
        [(1, " ".join(noise + item)), (2, " ".join(changed + noise).upper()), (3, " ".join(every_third)),
         (4, " ".join(noise)), (5, None), (6, " ".join(item[:10]))], DOCUMENTS)
    benchmark = spark.createDataFrame([(0, " ".join(item)), (0, " ".join(item)), (1, None), (2, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.agreeing_words) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()}
    assert {(d, i) for d, i, _ in found} == {(1, 0), (2, 0)} and (1, 0, 13) in found
    assert benchmark_leaks.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_leak_only_as_a_whole(spark):
    item, noise = prose(11, 5), prose(12, 20)
    documents = spark.createDataFrame(
        [(1, " ".join(noise + item)), (2, " ".join(item).upper()), (3, " ".join(item[:4] + noise)), (4, None), (5, "")], DOCUMENTS)
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, noise[3]), (2, ""), (3, None)], "item_id long, text string")
    found = {tuple(r) for r in benchmark_leaks.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 0, 5), (2, 0, 5), (1, 1, 1), (3, 1, 1)}


def test_languages_of_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.trained_on(documents)
    held = documents.where(language_id.held_out(documents["doc_id"]) & documents["lang"].isNotNull())
    found = language_id.predict_languages(held, model).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (4, "the " * 50_000)], DOCUMENTS)
    labels = {r.doc_id: r.lang_pred for r in language_id.predict_languages(odd, model).collect()}
    assert [labels[k] for k in (1, 2, 3)] == ["und"] * 3 and labels[4] in model.languages
    assert {r.lang_pred for r in language_id.predict_languages(odd, None).collect()} == {"und"}


def test_words_are_runs_of_letters():
    text = "".join(f"a{chr(c)}b " for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    runs = "".join(c if c.isalpha() else " " for c in text).split()
    assert language_id.letters(text) == runs and language_id.letters("½ 12 _") == language_id.letters("") == []


def test_long_texts_are_split_quickly():
    text = "many words é " * 50_000

    def seconds(split):
        start = time.process_time()
        split(text)
        return time.process_time() - start
    plain = min(seconds(re.compile(r"[^\W\d_]+").findall) for _ in range(3))
    assert min(seconds(language_id.letters) for _ in range(3)) < 5 * plain


def test_texts_without_language_labels_stay(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, "12 %%", None), (3, None, None), (4, "é", None)],
                                      DOCUMENTS + ", lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, documents, "").collect()} == {1, 4}


def test_gradients_match_small_steps():
    model = language_id.LanguageModel(["a", "b"], hidden=3)
    words, wanted = [b"ab", b"cde"], np.array([0, 1])
    model.output["weight"] += np.random.default_rng(0).normal(size=(6, 2)).astype(np.float32)

    def loss():
        data, sizes = language_id.padded(words)
        labels = model._labels(model._states(data, sizes))
        return -sum(np.log(labels[t, k, wanted[k]]) for k in range(2) for t in range(sizes[k])) / sizes.sum()

    for weights, gradients in model.gradients(words, wanted):
        for name, slope in gradients.items():
            place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
            weights[name][place] += 0.01
            above = loss()
            weights[name][place] -= 0.02
            assert (above - loss()) / 0.02 == pytest.approx(slope[place], rel=0.05)
            weights[name][place] += 0.01


def test_toxicity_of_disguised_insults(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.character_model(documents)
    weights = toxicity.learn(toxicity.labelled_sample(documents, labels), toxicity.Restorer(model))
    # Made-up texts with insults in disguise, among them clean, empty and null ones.
    texts = ["you l0ser", "an !diot", "i d i o t", "such tr@sh", "l" + "0" * 40 + "ser", "you-are-a-complete-l00ser-and-an-!d10t-ok",
             "hello there", "", None, "3 + 4 = 7", "%" * 100_000]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), model, weights).collect()
    assert [r.score >= 0.3 for r in sorted(found)] == [True] * 6 + [False] * 5
    held = labels.where(language_id.held_out(labels["doc_id"]))
    scored = toxicity.score_toxicity(documents, model, weights).join(held, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.toxic == 1) for r in scored]) > 0.95
