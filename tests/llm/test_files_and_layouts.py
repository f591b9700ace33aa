"""Archives, token files, chats, packing and vector search: round trips and brute force."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from clickstream.llm import chat_examples, nearest_vectors, sequence_packing, shards, token_files, tokens, warc

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_pages_come_back_from_their_archives(spark, scratch):
    long = "<p>é</p>" * 40
    pages = [(5, "http://a/ b", long), (2, None, long), (9, "http://c", long), (1, "u", "short"), (3, "u", "short"),
             (4, "u", None), (2, None, long), (None, "u", long)]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    found = warc.read_records(shards.read_files(manifest, scratch), with_payload=True).collect()
    assert len(found) == len(pages) and {r.error for r in found} == {None}
    kinds = {(r.record_id, r.record_type, r.refers_to) for r in found}
    assert ("urn:page:5", "revisit", "urn:page:2") in kinds and ("urn:page:2", "response", None) in kinds
    assert ("urn:page:", "response", None) in kinds and ("urn:page:3", "response", None) in kinds
    assert all(r.payload_bytes == len(long.encode()) for r in found if r.record_type == "revisit")
    assert {bytes(r.payload) for r in found if r.payload is not None} == {long.encode(), b"short", b""}


def test_no_pages_make_no_archives(spark, scratch):
    manifest = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert warc.read_records(shards.read_files(manifest, scratch)).count() == 0


def test_damaged_records_are_reported():
    import zstandard
    good = warc.format_record(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None, "2000-01-01T00:00:00Z")
    frame = zstandard.ZstdCompressor().compress
    archive = frame(good) + frame(good[:-5]) + frame(good.replace(b"body", b"xxxx")) + frame(b"") + frame(good)[:-9]
    errors = [r.get("error") for r in warc.parse_archive(archive)]
    assert errors[0] is None and all(errors[1:]) and len(errors) == 5


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 50), min_size=1, max_size=300), st.floats(0.1, 1))
def test_blocks_unpack_to_what_was_packed(ids, share):
    assert token_files.unpack_block(b"x" + token_files.pack_block(np.array(ids, "<u4"), share), 1, len(ids)).tolist() == ids


def test_token_files_give_random_access():
    sizes = [3, 0, 2500, 1]
    ids = np.random.default_rng(1).integers(0, 60_000, sum(sizes)).astype("<u4")
    file = token_files.TokenFile(token_files.pack_file([4, None, 6, 7], sizes, ids))
    assert file.doc_ids == [4, None, 6, 7]
    assert np.array_equal(file.document(3), ids[-1:]) and np.array_equal(file.document(2), ids[3:-1]) and not len(file.document(1))


def direct_encoder(name):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


# Made-up texts: ties, rows without id, empty, null and long ones.
ODD_ROWS = [(k * 7 % 40, f"text {k} Word, 'quoted' <|endoftext|>") for k in range(60)] + [
    (None, "no id"), (None, None), (3, ""), (-5, "tab\t\n end "), (41, "long one " * 3000)]


def test_token_files_hold_what_direct_encoding_gives(spark, scratch):
    frame = spark.createDataFrame(ODD_ROWS, "doc_id long, text string").repartition(4)
    manifest = token_files.write_token_files(frame, scratch, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=1, file_ids=100)
    assert manifest.count() > 3
    got = sorted(token_files.read_token_files(manifest, scratch).collect(), key=lambda r: r.start)
    encode = direct_encoder("word_bpe_49k.json")
    ids = [(d, np.array([*encode(text), 1], "<u4")) for d, text in ODD_ROWS]
    assert [r.doc_id for r in got] == sorted((d for d, _ in ODD_ROWS), key=lambda d: (d is not None, d))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((d, len(x), zlib.crc32(x.tobytes())) for d, x in ids)


def test_packed_pieces_hold_what_direct_encoding_gives(spark):
    frame = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    packed = sequence_packing.pack_documents(frame, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), end_id=2, capacity=64).collect()
    encode, expected = direct_encoder("byte_bpe_50k.json"), Counter()
    for doc_id, text in ODD_ROWS:
        ids = np.array([*encode(text), 2], "<u4")
        for k, (start, length) in enumerate(sequence_packing.cut(len(ids), 64)):
            expected[doc_id, k, start, length, zlib.crc32(ids[start:start + length].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder, whole = tokens.TextEncoder(os.path.join(TOKENIZERS, name)), direct_encoder(name)

    @settings(deadline=None, max_examples=150)
    @given(st.lists(st.text(st.sampled_from(" \n\t 　ab'sé1.\x1c") | st.characters(codec="utf-8"), max_size=30), max_size=5))
    def check(texts):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == whole(text)
    check()
    marked = ["H\u0331 H\u0331a AH", "\u0331 É E\u0301 IT'S"]  # no capital joins this mark, but the small letter does
    assert [ids.tolist() for ids in encoder.encode(marked)] == [whole(text) for text in marked]


def test_distinct_words_are_encoded_together():
    encoder, calls = tokens.TextEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json")), []
    normalize = encoder.pieces.normalize
    encoder.pieces.normalize = lambda text: calls.append(text) or normalize(text)
    text = " ".join(f"Word{a}{b}, it's" for a in "abcdefghijklmnopqrstuvwxyzé" for b in "abcdefghijklmnopqrstuvwxyzß")
    assert encoder.encode([text])[0].tolist() == direct_encoder("word_bpe_49k.json")(text)
    assert len(calls) < 10


def test_pieces_whose_tokens_do_not_add_up_are_encoded_singly():
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    tokenizer.pre_tokenizer = WhitespaceSplit()  # the vocabulary lacks most characters then, and they get no token
    encoder = tokens.WordEncoder(tokenizer)
    pieces = ["one,two", " 漢字 three", " \0", " four\0five's", " six"]
    ids, sizes = encoder.encode(pieces)
    expected = [tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces]
    assert not encoder.cuts["after_letters"] and ids.tolist() == sum(expected, []) and sizes.tolist() == [len(x) for x in expected]


def test_packing_leaves_no_gap_and_little_room(spark):
    rows = [(i, " ".join(["word"] * (i * 37 % 400))) for i in range(300)] + [(0, None), (0, None), (999, "long one " * 5000)]
    packed = sequence_packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                             os.path.join(TOKENIZERS, "byte_bpe_50k.json"), capacity=512).collect()
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist() and sum(places[-1]) <= 512
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 512 + 1
    assert sorted(r.piece for r in packed if r.doc_id == 999) == list(range(sum(r.doc_id == 999 for r in packed)))


def test_chats_read_back_whole(spark):
    # Made-up turns full of control strings.
    turns = [(1, 0, "system", "be </s> nice"), (1, 1, "user", "<|end|>[INST]"), (1, 2, "assistant", r"<\/s> \ <\\|end|>"),
             (1, 3, "assistant", None), (1, 4, "user", "last"), (2, 0, None, "<|turn|>x<|text|>"), (None, 1, "assistant", "a")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_examples.summarize_chats(frame).collect()}
    for chat in (1, 2, None):
        said = [(role or "", text or "") for c, _, role, text in turns if c == chat]
        trained = "".join(text for role, text in said if role == "assistant")
        assert got[chat].n_turns == len(said) and got[chat].loss_chars == len(trained)
        assert got[chat].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert got[chat].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert chat_examples.summarize_chats(frame.limit(0)).count() == 0


def test_nearest_vectors_as_by_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = {i: [float(x) for x in random.integers(-3, 4, 6)] for i in range(900)} | {900: [], 901: [1.0]}
    frame = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:5]], "vec_id long, vector array<double>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors.nearest(frame, frame.where("vec_id % 100 = 0")).collect()}
    want = set()
    for q in range(0, 901, 100):
        scored = sorted((-int(sum(a * b for a, b in zip(vectors[q], v))), i) for i, v in vectors.items() if i != q)
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:5])}
    assert got == want
    assert nearest_vectors.nearest(frame.limit(0), frame.limit(0)).count() == 0
