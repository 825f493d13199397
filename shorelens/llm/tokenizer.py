"""Encode text with a `tokenizers` vocabulary file, caching the token ids of each distinct word per worker."""

import json
import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shorelens.llm.batches import (
    WorkerSingleton,
    to_bytes_list,
    sizes_to_offsets,
    bounded_slices,
    build_binary_array,
    flatten_binary_array,
)
from shorelens.llm.memo import BatchMemoizer

TOKEN_ID = np.dtype("<u4")

# Per-worker memory budget for the cache of encoded words, enough for about a million entries.
MEMO_BYTES = 48 << 20
_BYTES_PER_ENCODE_CALL = 4096

# Pre-tokenizer pattern for vocabularies with an end-of-word suffix. Like the byte-level pattern, it has no lookbehind.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# One whitespace character, then characters whose UTF-8 length is unchanged by NFC and lowercasing: ASCII, Latin-1
# letters, lowercase Greek, Cyrillic and CJK. Concatenating such pieces always leaves a safe split point between them.
_PLAIN_PIECE_PATTERN = r"\A[ \n][!-~À-ÿα-ωЀ-џ一-鿿]+\z"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Encoder:
    """Encodes texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does, then appends `end_id`.

    When the tokenizer configuration allows it, texts are split at positions that no token can span, and only uncached
    pieces are passed to the library. Words repeat so often in natural text that this is several times faster.
    `id_type` is the smallest integer dtype that holds every id.
    """

    def __init__(self, definition: str, end_id: int | None = None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._memo = BatchMemoizer(self._encode_anew, MEMO_BYTES)
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.min_scalar_type(max(*vocabulary.values(), end_id or 0))
        self._may_cut = _supports_wordwise_encoding(config)
        self._drops_space = _get_stage_steps(config, "pre_tokenizer")[:1] == [
            _WORD_SPLIT_PRETOKENIZER
        ]
        self._may_fold = (
            self._may_cut and self._drops_space and _ignores_initial_case(config)
        )
        self._token_bytes = (
            _token_bytes(config["model"], vocabulary) if self._may_cut else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all UTF-8 `texts` as one flat array, and the offsets that delimit each text."""
        content, text_offsets = flatten_binary_array(texts)
        if self._may_fold:
            content = _folded(content)
        is_split = (
            _find_safe_split_points(content)
            if self._may_cut
            else np.zeros(len(content) + 1, bool)
        )
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)

        pieces = build_binary_array(content, split_points).dictionary_encode()
        id_bytes, piece_offsets = flatten_binary_array(
            self._memo(pieces.dictionary).take(pieces.indices)
        )
        ids = id_bytes.view(self.id_type).astype(TOKEN_ID)
        offsets = (
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // self.id_type.itemsize
        )
        if self._end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_anew(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces and return each one's token ids as bytes.

        Pieces are concatenated where that is safe, because every tokenizer input has a fixed overhead.
        """
        is_plain = pc.match_substring_regex(
            pieces.view(pa.large_string()), _PLAIN_PIECE_PATTERN
        )
        can_concat = is_plain.to_numpy(zero_copy_only=False) & (
            self._token_bytes is not None
        )
        concat_idx = np.flatnonzero(can_concat)
        separate_idx = np.flatnonzero(~can_concat)
        results = []
        for subset, encode in (
            (pieces.take(concat_idx), self._encode_joined),
            (pieces.take(separate_idx), self._encode_apart),
        ):
            for span in bounded_slices(
                pc.binary_length(subset).to_numpy(), _BYTES_PER_ENCODE_CALL
            ):
                ids, offsets = encode(subset[span])
                results.append(build_binary_array(ids, offsets * self.id_type.itemsize))
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([concat_idx, separate_idx]), kind="stable")
        )

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain pieces as one concatenated text, recovering their offsets from the tokens' byte lengths."""
        content, offsets = flatten_binary_array(pieces)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [content.tobytes().decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        piece_offsets = offsets - self._drops_space * np.arange(len(offsets))
        # Out-of-vocabulary characters are dropped, so encode the pieces separately if the byte counts differ.
        return (
            (ids, np.searchsorted(token_offsets, piece_offsets))
            if token_offsets[-1] == piece_offsets[-1]
            else self._encode_apart(pieces)
        )

    def _encode_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = [piece.decode(errors="replace") for piece in to_bytes_list(pieces)]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return np.array(encoding.ids, self.id_type), offsets


def load_encoder(
    spark: SparkSession, file: str, end_id: int | None = None, folder: str | None = None
) -> WorkerSingleton[Encoder]:
    """Load an encoder from a vocabulary `file`, which is read only on the driver.

    A relative path is resolved against `folder`, which defaults to the TOKENIZER_DIR environment variable.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    return WorkerSingleton(
        spark, partial(Encoder, path.read_text(encoding="utf-8"), end_id)
    )


def _get_stage_steps(definition: dict, stage: str) -> list[dict]:
    step = definition.get(stage)
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether every tokenizer step is known to be unaffected by splitting at `_find_safe_split_points`."""
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    pre_tokenizers = _get_stage_steps(definition, "pre_tokenizer")
    return (
        all(
            step in safe_normalizers
            for step in _get_stage_steps(definition, "normalizer")
        )
        and all(
            step == _WORD_SPLIT_PRETOKENIZER or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and sum(step["type"] == "ByteLevel" for step in pre_tokenizers) <= 1
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and any(
            step == _WORD_SPLIT_PRETOKENIZER or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
        and not definition["model"].get("dropout")
        and not any(
            re.search(r"[\s.,]", token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition.get("added_tokens", [])
        )
    )


def _ignores_initial_case(definition: dict) -> bool:
    """Return whether token ids are independent of the case of a word's first letter."""
    starts_with_letter = (
        token["content"][:1].isalpha() for token in definition.get("added_tokens", [])
    )
    return {"type": "Lowercase"} in _get_stage_steps(
        definition, "normalizer"
    ) and not any(starts_with_letter)


def _token_bytes(model: dict, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return a lower bound on the text bytes each token id covers, or None if the token strings do not determine it."""
    if model["type"] != "BPE" or any(
        map(model.get, ("unk_token", "continuing_subword_prefix", "byte_fallback"))
    ):
        return None
    suffix = model.get("end_of_word_suffix") or ""
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [
        len(token.removesuffix(suffix)) for token in vocabulary
    ]
    return lengths


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask of each space or newline after non-whitespace, and each period or comma after an ASCII letter."""
    is_split = np.zeros(len(content) + 1, bool)
    prev_bytes, next_bytes = content[:-1], content[1:]
    ends_word = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    is_letter = (prev_bytes | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_split[1:-1] = (
        ends_word | ((next_bytes == ord(".")) | (next_bytes == ord(","))) & is_letter
    )

    after_multibyte = np.flatnonzero(ends_word & (prev_bytes > 127)) + 1
    suffixes = (
        content[after_multibyte - 2].astype(np.int32) << 8
        | content[after_multibyte - 1]
    )
    is_split[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return is_split


def _folded(content: np.ndarray) -> np.ndarray:
    """Replace newlines with spaces and lowercase A-Z after a space, so variants of a word share one cache entry."""
    content = content.copy()
    content[content == ord("\n")] = ord(" ")
    upper_idx = np.flatnonzero(content[1:-1] - np.uint8(ord("A")) < 26) + 1
    # Skip letters that may precede a combining mark (lead byte 0xCC and up): some marks compose with only one case.
    content[
        upper_idx[
            (content[upper_idx - 1] == ord(" ")) & (content[upper_idx + 1] < 0xCC)
        ]
    ] |= np.uint8(0x20)
    return content
