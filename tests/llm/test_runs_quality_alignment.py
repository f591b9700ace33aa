"""Periodic runs, compression-based quality and tokenizer alignment: brute force and held-out accuracy."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickstream.llm import periodic_runs, quality, token_alignment
from clickstream.llm.language_id import held_out

DOCUMENTS = "doc_id long, text string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
A_FILE, B_FILE = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def runs_by_brute_force(words):
    runs, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            smaller = any(all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((i, length, period))
            i = j + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9).flatmap(
    lambda unit: st.tuples(st.just(unit), st.integers(0, 9), st.lists(st.sampled_from([b"a", b"b"]), max_size=6))), min_size=1, max_size=5))
def test_runs_as_by_brute_force(parts):
    texts = [unit * times + rest for unit, times, rest in parts]
    for words, runs, repeated in zip(texts, *periodic_runs.runs_of_texts(texts)):
        expected = runs_by_brute_force(words)
        assert [tuple(run) for run in runs.tolist()] == expected
        assert set(np.flatnonzero(repeated)) == {i for start, length, q in expected for i in range(start + q, start + length)}


def test_documents_collapse_to_first_periods(spark):
    rows = [(1, "x " + "a b c " * 5 + "y"), (2, None), (3, ""), (3, "w\t" * 6), (None, "one two"), (4, "é " * 300_000)]
    frame = spark.createDataFrame([(*row, 7) for row in rows], DOCUMENTS + ", runs int")
    got = {(r.doc_id, r.kept_text): (len(r.runs), r.strongest and tuple(r.strongest)) for r in periodic_runs.collapse_runs(frame).collect()}
    assert got == {(1, "x a b c y"): (1, (1, 15, 3)), (2, ""): (0, None), (3, ""): (0, None), (3, "w"): (1, (0, 6, 1)),
                   (None, "one two"): (0, None), (4, "é"): (1, (0, 300_000, 1))}
    summary = {r.doc_id: r for r in periodic_runs.summarize_runs(frame.where("doc_id = 1")).collect()}[1]
    assert summary.exponent_milli == 5000 and summary.runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert periodic_runs.summarize_runs(frame.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.learn_quality(documents, labels)
    held = labels.where(held_out(labels["doc_id"]))
    scored = quality.score_quality(documents, model).join(held, "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in scored]) > 0.97
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "x", 0), (4, "word " * 100_000, 0)], DOCUMENTS + ", score int")
    found = {r.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert found[1] == found[2] and all(0 <= score <= 1 for score in found.values()) and found[4] < 0.7


@pytest.mark.parametrize("rows", [[], [(1, 1), (2, 1)], [(k, k % 2) for k in range(1, 9)]])
def test_quality_from_few_labels(spark, rows):
    documents = spark.createDataFrame([(k, f"text {k}") for k in range(1, 9)], DOCUMENTS)
    model = quality.learn_quality(documents, spark.createDataFrame(rows, "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents, model).collect())


def links_by_brute_force(texts):
    """Each text's groups, cut where tokens of both end, from encoding whole texts."""
    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    a_bytes, b_bytes = token_alignment.ByteLevelEncoder.from_file(A_FILE).token_bytes, token_alignment.PieceEncoder(B_FILE).token_bytes
    for text in texts:
        sides = [(a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)] if text else []
        if any(b"".join(known[i] for i in ids) != (" " + text).encode() for ids, known in sides):
            sides = []
        ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for ids, known in sides]
        groups, before = [], 0
        for cut in sorted(set.intersection(*map(set, ends))) if ends else []:
            groups.append([[i for i, end in zip(ids, places) if before < end <= cut] for (ids, _), places in zip(sides, ends)])
            before = cut
        yield groups


def test_tokens_align_as_by_brute_force(spark, scratch):
    choose = random.Random(3)
    letters = ["a", "b", "the", "ing", " ", " ", "\n", "\t", "é", "▁", "😀", "1", ".", "'s", "</s>", "<|endoftext|>", "　", "\x1c"]
    texts = ["".join(choose.choices(letters, k=choose.randint(0, 30))) for _ in range(300)] + [None, "", " ", "same text", "same text"]
    rows = [(i if i % 50 else None, text, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, DOCUMENTS + ", groups string").repartition(3)
    aligned = token_alignment.align_tokenizers(frame, A_FILE, B_FILE)
    aligned.withColumnRenamed("groups", "groups_sha256").write.parquet(f"{scratch}/aligned")
    got = token_alignment.add_link_counts(spark.read.parquet(f"{scratch}/aligned")).collect()

    groups = list(links_by_brute_force(texts))
    links = [[(x, y) for a, b in found for x in a for y in b] for found in groups]
    count = Counter(pair for found in links for pair in set(found))
    best = Counter()
    for (x, _), times in count.items():
        best[x] = max(best[x], times)
    expected = [(rows[i][0], sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links[i]),
                 ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found),
                 sum(count[p] == best[p[0]] for p in links[i]), sum(count[p] for p in links[i])) for i, found in enumerate(groups)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_documents_have_no_links(spark, scratch):
    aligned = token_alignment.align_tokenizers(spark.createDataFrame([], DOCUMENTS), A_FILE, B_FILE)
    aligned.withColumnRenamed("groups", "groups_sha256").write.parquet(f"{scratch}/aligned")
    assert token_alignment.add_link_counts(spark.read.parquet(f"{scratch}/aligned")).count() == 0
