"""Encode and decode with a SentencePiece BPE model, producing the same ids as the `sentencepiece` library.

The library is only used to parse the model file and apply its character normalization map, if any. Texts are split into
chunks at byte boundaries that no piece can span, and each distinct chunk is tokenized by `backtracking` once per worker.
No shuffle is needed.
"""

import os
import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from shorelens.llm.backtracking import BacktrackingTokenizer
from shorelens.llm.batches import (
    WorkerSingleton,
    to_bytes_list,
    sizes_to_offsets,
    build_binary_array,
    expand_ranges,
    flatten_binary_array,
    map_texts,
    build_struct_array,
)
from shorelens.llm.memo import BatchMemoizer

# Per-worker cache size for encoded chunks, enough for about two million entries.
MEMO_BYTES = 96 << 20

# The marker SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
# Python's `surrogateescape` handler decodes each invalid UTF-8 byte to one of these surrogates.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class SentencePieceCodec:
    """Encoder and decoder for a serialised model. Both replace each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, definition: bytes):
        model = _parse_model_proto(definition)
        piece_types = model_format.ModelProto.SentencePiece
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._trims_spaces = model.normalizer_spec.remove_extra_whitespaces
        self._rewrite = self._rewrite_back = None
        if model.normalizer_spec.precompiled_charsmap:
            # Unlike a standalone normalizer, a processor leaves user-defined pieces unchanged.
            self._rewrite = SentencePieceProcessor(model_proto=definition).normalize
        if model.denormalizer_spec.precompiled_charsmap:
            self._rewrite_back = SentencePieceNormalizer(
                normalizer_spec=model.denormalizer_spec
            ).normalize
        self._unknown_id = [entry.type for entry in model.pieces].index(
            piece_types.UNKNOWN
        )
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        scores = {}
        surfaces = []
        text_types = (piece_types.NORMAL, piece_types.USER_DEFINED)
        for token_id, entry in enumerate(model.pieces):
            if entry.type in text_types:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                self._ids[piece] = token_id
                surfaces.append(piece.encode())
                if entry.type == piece_types.NORMAL:
                    scores[piece] = entry.score
            elif entry.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = token_id
            else:
                surfaces.append(
                    model.trainer_spec.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )

        self._backtracker = BacktrackingTokenizer(scores)
        # User-defined pieces, such as chat markers, are matched whole, longest first, and never merged.
        reserved = sorted(self._ids.keys() - scores.keys(), key=len, reverse=True)
        self._reserved = (
            re.compile(f"({'|'.join(map(re.escape, reserved))})") if reserved else None
        )
        self._memo = BatchMemoizer(self._encode_anew, MEMO_BYTES)
        self._may_cut = _build_safe_split_table([piece.encode() for piece in self._ids])
        self._is_silent = np.array([not surface for surface in surfaces])
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        leading_space = b" " if self._adds_space or self._trims_spaces else b""
        # Decode table layout: each id's surface form, then each id's start-of-text form, then one invalid UTF-8 byte.
        initial_surfaces = [
            surface.removeprefix(leading_space) if entry.type in text_types else surface
            for surface, entry in zip(surfaces, model.pieces)
        ]
        self._starts_text = np.array(
            list(map(bool, initial_surfaces if self._trims_spaces else surfaces))
        )
        self._surfaces = pa.array(
            [*surfaces, *initial_surfaces, b"\xff"], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each value of the binary array `texts` as a list of token ids."""
        content, offsets = self._normalized(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = build_binary_array(content, chunk_offsets).dictionary_encode()
        id_bytes, byte_offsets = flatten_binary_array(
            self._memo(chunks.dictionary).take(chunks.indices)
        )
        ids = id_bytes.view(np.int32)
        offsets = byte_offsets[np.searchsorted(chunk_offsets, offsets)] // ids.itemsize
        if not self._byte_ids:
            ids, offsets = _collapse_repeated_id(ids, offsets, self._unknown_id)
        return pa.ListArray.from_arrays(np.int32(offsets), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null lists are treated as empty."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_silent)
        if ((ids < 0) | (ids >= vocab_size)).any():
            raise ValueError(f"Ids must be numbers from 0 to {vocab_size - 1}")
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )

        surface_indices = ids.astype(np.int32)
        is_control = self._is_silent[ids]
        start_candidates = np.append(np.flatnonzero(self._starts_text[ids]), len(ids))
        prefix_ends = np.minimum(
            start_candidates[np.searchsorted(start_candidates, offsets[:-1])] + 1,
            offsets[1:],
        )
        surface_indices[
            expand_ranges(offsets[:-1], prefix_ends - offsets[:-1])[1]
        ] += vocab_size
        # A control id produces no output, but the bytes on either side of it must not combine into one character.
        surface_indices[1:][is_control[:-1] & self._continues[ids[1:]]] = 2 * vocab_size
        content, byte_offsets = flatten_binary_array(
            self._surfaces.take(surface_indices)
        )
        texts = _decode_utf8_lossy(build_binary_array(content, byte_offsets[offsets]))
        return (
            pa.array(self._rewrite_back(texts.to_pylist()), pa.string())
            if self._rewrite_back
            else texts
        )

    def _normalized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes to tokenize, with space markers replaced by spaces, and the text offsets."""
        if self._rewrite:
            normalized = pa.array(
                map(self._rewrite, to_bytes_list(texts)), pa.large_binary()
            )
            return flatten_binary_array(
                pc.replace_substring(normalized, _SPACE_MARK, " ")
            )
        content, offsets = flatten_binary_array(
            self._respaced(_decode_utf8_lossy(texts))
        )
        if not self._adds_space:
            return content, offsets
        has_text = np.diff(offsets) > 0
        return np.insert(
            content, offsets[:-1][has_text], ord(" ")
        ), offsets + sizes_to_offsets(has_text)

    def _respaced(self, texts: pa.Array) -> pa.Array:
        if not self._trims_spaces:
            return pc.replace_substring(texts, _SPACE_MARK, " ")
        # A literal space marker in the input counts as extra whitespace only at the end of the text.
        single_spaced = pc.replace_substring_regex(
            pc.ascii_ltrim(texts, " "), "  +", " "
        )
        return pc.ascii_rtrim(
            pc.replace_substring(single_spaced, _SPACE_MARK, " "), " "
        )

    def _split(self, text: str) -> list[str]:
        if self._reserved is None:
            return self._backtracker.split(text)
        parts = enumerate(self._reserved.split(text))
        return [
            piece
            for index, part in parts
            for piece in ([part] if index % 2 else self._backtracker.split(part))
        ]

    def _encode_anew(self, chunks: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for chunk in to_bytes_list(chunks):
            for piece in self._split(chunk.decode()):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                elif self._byte_ids:
                    ids.extend(
                        self._byte_ids[byte]
                        for byte in piece.replace(" ", _SPACE_MARK).encode()
                    )
                else:
                    ids.append(self._unknown_id)
            offsets.append(len(ids))
        return build_binary_array(
            np.array(ids, np.int32), ids.itemsize * np.array(offsets)
        )


def load_sentencepiece_model(
    spark: SparkSession, file: str, folder: str | None = None
) -> WorkerSingleton[SentencePieceCodec]:
    """Load a codec from a model `file`. The file is read on the driver, so executors do not need access to it.

    Relative paths are resolved against `folder`, which defaults to the TOKENIZER_DIR environment variable. Only BPE
    models that treat whitespace as a prefix are accepted. User-defined pieces, extra whitespace removal and character
    normalization (e.g. NFKC) are supported. Without byte fallback, each run of unknown characters becomes one unknown id.
    """
    definition = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()
    _parse_model_proto(definition)
    return WorkerSingleton(spark, partial(SentencePieceCodec, definition))


def encode_documents(
    docs: DataFrame, model: WorkerSingleton[SentencePieceCodec]
) -> DataFrame:
    """Return one row per input row with its token `ids`, without BOS or EOS ids.

    Null or empty texts have no ids, and long texts are not truncated. Ties between merges go to the leftmost one.
    Null and duplicate `doc_id`s are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        map_texts(lambda texts: model.get().encode(texts), "array<int>").alias("ids"),
    )


def decode_documents(
    encoded: DataFrame, model: WorkerSingleton[SentencePieceCodec]
) -> DataFrame:
    """Return one row per input row with the `text` decoded from `ids`, which need not come from `encode_documents`.

    A null or empty list decodes to an empty string; a null or out-of-range id raises an error. Null and duplicate
    `doc_id`s are preserved, other columns are ignored, and empty input returns no rows.
    """
    decode_udf = F.arrow_udf(lambda id_lists: model.get().decode(id_lists), "string")
    return encoded.select("doc_id", decode_udf("ids").alias("text"))


def round_trip(
    docs: DataFrame, model: WorkerSingleton[SentencePieceCodec]
) -> DataFrame:
    """Like `encode_documents`, but also return the `decoded` text in the same pass, to show where encoding is lossy."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.get().encode(texts)
        return build_struct_array(ids=ids, decoded=model.get().decode(ids))

    result = map_texts(encode_and_decode, "ids array<int>, decoded string")
    return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def _parse_model_proto(definition: bytes):
    model = model_format.ModelProto.FromString(definition)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    checks = {
        "is not of type BPE": trainer.model_type != trainer.BPE,
        "does not mark spaces": not normalizer.escape_whitespaces
        or any(" " in entry.piece for entry in model.pieces),
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "has unused pieces": any(
            entry.type == piece_types.UNUSED for entry in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"This SentencePiece model is not supported: it {' and '.join(errors)}"
        )
    return model


def _build_safe_split_table(pieces: list[bytes]) -> np.ndarray:
    """Flag each byte pair that is safe to split: the second byte starts a character and no piece contains the pair."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    # 0xFF is a safe separator because it never occurs in valid UTF-8.
    content = np.frombuffer(b"\xff".join(pieces), np.uint8)
    can_split[content[:-1], content[1:]] = False
    return can_split.ravel()


def _collapse_repeated_id(
    ids: np.ndarray, offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of `token_id` within each list, and return the updated ids and offsets."""
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == token_id) & (ids[:-1] == token_id)
    is_repeat[offsets] = False
    return ids[~is_repeat[:-1]], offsets - np.cumsum(is_repeat)[offsets]


def _decode_utf8_lossy(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                value.decode(errors="surrogateescape").translate(
                    _SURROGATE_REPLACEMENTS
                )
                for value in to_bytes_list(values)
            ]
        )
