"""Whole texts to token ids, fast on corpora whose words repeat.

Byte-pair tokenizers split a text into words first and then encode every
word by itself, so a word needs encoding once. Texts are cut between a
non-space and a following space or line feed, a place that no word crosses;
each distinct piece is encoded, and the pieces' ids are joined. The result
equals encoding the whole text, for tokenizers whose words never span such
a place (all whose split pattern allows white space only at a word's front).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a tokenizer gets at once.
TOGETHER = 50_000
#: Other white space before a space or line feed may form one word with it.
_joins_space = re.compile(r"[^\S \n][ \n]").search


class Pieces(NamedTuple):
    """Distinct pieces; text ``i`` consists of those numbered ``numbers[bounds[i]:bounds[i + 1]]``."""

    distinct: list[str]
    numbers: np.ndarray
    bounds: np.ndarray

    def totals(self, of_piece: np.ndarray) -> np.ndarray:
        """Each text's sum of a value that each distinct piece has."""
        return np.diff(np.append(0, np.cumsum(of_piece[self.numbers]))[self.bounds])


def cut(texts: list[str | None], after_letters: bool = False, lower: bool = False) -> Pieces:
    """``texts`` in pieces that tokenizers encode as in the whole text; a text that no cut is sure for is one piece.

    ``after_letters`` also cuts between an ASCII letter and another ASCII character, and ``lower`` puts ASCII
    letters in lower case unless a mark may follow; both leave fewer distinct pieces.
    """
    data = [(text or "").encode() for text in texts]
    whole = b"".join(data)
    starts = np.cumsum([0, *map(len, data)])
    signs = np.frombuffer(whole, np.uint8)
    if lower:
        capital = signs - np.uint8(65) < 26
        capital[:-1] &= signs[1:] < 128
        signs = signs + capital * np.uint8(32)
        whole = signs.tobytes()
    space = (signs == 32) | (signs == 10)
    first = space & ~np.append(True, space[:-1])[:len(space)]
    if after_letters:
        letter = (signs | 32) - np.uint8(97) < 26
        first[1:] |= letter[:-1] & ~letter[1:] & (signs[1:] < 128)
    if _joins_space("".join(filter(None, texts))):
        for i in (i for i, text in enumerate(texts) if text and _joins_space(text)):
            first[starts[i]:starts[i + 1]] = False
    first[starts[:-1][np.diff(starts) > 0]] = True
    places = np.append(np.flatnonzero(first), len(whole)).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(whole)]).dictionary_encode()
    return Pieces(found.dictionary.to_pylist(), found.indices.to_numpy(), np.searchsorted(places, starts))


def by_text_size(batch: pa.RecordBatch, column: int, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with up to ``most`` bytes of text in ``column`` together; a longer text comes alone."""
    first, held = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if i > first and held + size > most:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if batch.num_rows:
        yield batch.slice(first)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each start, ``size`` of them."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def encodable_together(pieces: list[str], most: int = 2000) -> Iterator[list[str]]:
    """``pieces`` in consecutive groups whose joined text has their tokens.

    All but a group's first start with a space or line feed, and all but its last end with neither.
    """
    start = 0
    loose = {k for i, piece in enumerate(pieces) for k in (i * (piece[0] not in " \n"), (i + 1) * piece[-1].isspace())}
    for i in sorted(loose | {*range(0, len(pieces), most), len(pieces)}):
        if i > start:
            yield pieces[start:i]
        start = i


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteLevelEncoder:
    """The ids that a byte-level tokenizer file gives, found by a faster library with the same vocabulary.

    The file must split words by ``BYTE_LEVEL_WORDS`` and number its entries in
    the order of their merges. Strings of special tokens are ordinary text.
    """

    def __init__(self, vocabulary: dict[str, int]):
        signs = byte_signs()
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes([signs[c] for c in token])
        self.sizes = np.array([len(token) for token in self.token_bytes])
        ranks = {token: number for number, token in enumerate(self.token_bytes) if token}
        self.words = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def from_file(cls, tokenizer_file: str) -> ByteLevelEncoder | None:
        """An encoder, or none if the file is not of the plain byte-level kind."""
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        plain = content["normalizer"] is None and (content["pre_tokenizer"] or {}).get("type") == "ByteLevel"
        return cls(content["model"]["vocab"]) if plain else None

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, piece after piece, and how many each piece has."""
        ids = np.concatenate([np.zeros(0, np.uint32), *[self.words.encode_to_numpy("".join(some), disallowed_special=())
                                                        for some in encodable_together(pieces)]])
        return ids, sizes_by_bytes(self.sizes[ids], pieces)


def sizes_by_bytes(token_sizes: np.ndarray, pieces: list[str]) -> np.ndarray:
    """How many tokens each piece has, given that the tokens' bytes are those of the pieces."""
    ends = np.cumsum(pc.binary_length(pa.array(pieces, pa.string())).to_numpy(), dtype=np.int64)
    return np.diff(np.searchsorted(np.cumsum(token_sizes), ends, "right"), prepend=0)


class WordEncoder:
    """Encodes many pieces of text in one go, with tokenizers that leave out white space.

    Tokens spell the normalized text, so their sizes tell which piece each of
    them belongs to. Where they do not add up, every piece is encoded by itself.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.words = Tokenizer(tokenizer.model)
        if tokenizer.pre_tokenizer:
            self.words.pre_tokenizer = tokenizer.pre_tokenizer
        self.cuts = {"after_letters": self._splits_after_letters(), "lower": self.normalize(ascii_uppercase) == ascii_lowercase}
        vocabulary, suffix = self.words.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]

    def _splits_after_letters(self) -> bool:
        """Whether a word always ends between a letter and another visible ASCII character."""
        if not self.words.pre_tokenizer:
            return False
        signs = [sign for sign in map(chr, range(33, 127)) if not sign.isalpha()]
        return all(self.words.pre_tokenizer.pre_tokenize_str(f"a{sign}{end}")[0][1] == (0, 1) for sign in signs for end in ("", "s", "1"))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = self.normalize("\0".join([*pieces, ""]))
        signs = np.frombuffer(text.encode(), np.uint8)
        ends = np.cumsum((signs != 0) & (signs != 32))[signs == 0]
        ids = self._ids(text.replace("\0", " "))
        spelled = np.append(0, np.cumsum(self.sizes[ids]))
        places = np.searchsorted(spelled, ends, "right") - 1
        if len(ends) == len(pieces) and spelled[-1] == ends[-1] and np.array_equal(spelled[places], ends):
            return ids, np.diff(places, prepend=0)
        found = [self._ids(self.normalize(piece)) for piece in pieces]
        return np.concatenate(found), np.array([len(ids) for ids in found])

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, piece after piece, and how many each piece has."""
        groups = np.cumsum([len(piece) for piece in pieces], dtype=np.int64) // TOGETHER
        bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(pieces)]
        found = [self._encode(pieces[i:j]) for i, j in zip(bounds, bounds[1:]) if j > i]
        return (np.concatenate([np.zeros(0, np.uint32), *[ids for ids, _ in found]]),
                np.concatenate([np.zeros(0, np.int64), *[sizes for _, sizes in found]]))


class TextEncoder:
    """Encodes texts with one tokenizer file. Strings of special tokens inside a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        self.pieces = ByteLevelEncoder.from_file(tokenizer_file) or WordEncoder(Tokenizer.from_file(tokenizer_file))
        self.cuts = self.pieces.cuts if isinstance(self.pieces, WordEncoder) else {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        pieces = cut(texts, **self.cuts)
        ids, sizes = self.pieces.encode(pieces.distinct)
        found = ids[spread((np.cumsum(sizes) - sizes)[pieces.numbers], sizes[pieces.numbers])]
        return np.split(found, np.cumsum(pieces.totals(sizes))[:-1]) if texts else []


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of a tokenizer file, which each process loads once for all its tasks."""
    return TextEncoder(tokenizer_file)
