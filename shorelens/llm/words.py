"""Tokenize and shingle batches of texts into flat arrays of 64-bit hashes."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shorelens.llm.batches import to_bytes_list, sizes_to_offsets

_ASCII_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_NON_ASCII_SEPARATOR_RE = re.compile(r"[^\x00-\x7f\w]")
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, Hiragana, Katakana and Han.
_UNSPACED_SCRIPT_RE = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])"
)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Tokenize into alphanumeric runs in any script, normalizing case and Unicode form and dropping punctuation."""
    return (
        (text if text.isascii() else _folded(text).encode())
        .translate(_ASCII_TRANSLATION_TABLE)
        .split()
    )


def segmented_words(text: bytes) -> list[bytes]:
    """Tokenize like `plain_words`, but emit one token per character for scripts written without spaces."""
    if not text.isascii():
        text = " ".join(_UNSPACED_SCRIPT_RE.split(_folded(text))).encode()
    return text.translate(_ASCII_TRANSLATION_TABLE).split()


def split_texts(
    texts: pa.Array, tokenize: Callable[[bytes], list[bytes]]
) -> tuple[list[bytes], np.ndarray]:
    """Tokenize all texts and return a flat list of words with the offsets that delimit each text."""
    words_per_text = [tokenize(text) for text in to_bytes_list(texts)]
    return list(chain.from_iterable(words_per_text)), sizes_to_offsets(
        [len(words) for words in words_per_text]
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across equal-length columns of unsigned integers."""
    hashes = _HASH_MULTIPLIER
    for column in columns:
        hashes = hashes ^ column
        for _ in range(2):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_window_columns(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return columns whose rows are the sliding windows of `window_size` consecutive values."""
    n_windows = max(0, len(values) - window_size + 1)
    return [values[start : start + n_windows] for start in range(window_size)]


def shingle_starts(
    word_offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each shingle that lies within one text, and the per-text offsets into those indices."""
    counts = np.maximum(np.diff(word_offsets) - shingle_size + 1, 0)
    shingle_offsets = sizes_to_offsets(counts)
    return (
        np.arange(shingle_offsets[-1])
        + np.repeat((word_offsets - shingle_offsets)[:-1], counts),
        shingle_offsets,
    )


def _folded(text: bytes) -> str:
    return _NON_ASCII_SEPARATOR_RE.sub(
        " ", unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )
