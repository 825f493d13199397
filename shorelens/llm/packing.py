"""Harmonic bin packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A piece longer than 1/(k+1) of the capacity and at most 1/k of it belongs to size class k, and a sequence of class k
holds exactly k pieces. Placing a piece requires no search and no coordination between classes or workers, so each task
packs its own partition in a streaming pass, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shorelens.llm.batches import WorkerSingleton, text_bytes, chunk_by_text_size
from shorelens.llm.tokenizer import TOKEN_ID, Encoder

SEQUENCE_SCHEMA = """
    sequence_id long, size_class int, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
_TOKENS_PER_BATCH = 1 << 19


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacking:
    """Strategy for splitting documents and packing the pieces into sequences of `capacity` tokens.

    Pieces in the last size class, `classes`, are too small for a fixed count to matter and are packed with next-fit.
    Plain harmonic packing spends about a fifth of its sequences on padding, so a piece that would leave more than
    `max_slack` tokens of its slot unused is split to fill a slot of the next class exactly. With `max_slack` as large
    as the capacity, only documents that exceed the capacity are split.
    """

    capacity: int = 1024
    classes: int = 16
    max_slack: int = 16
    pad_id: int = 0

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_slack must not be negative"
            )

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cut(self, doc_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start and length of each piece of a document."""
        start = 0
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            size_class = self.size_class(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.max_slack
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size class and pieces of each sequence, keeping at most one open bin per class.

        Pieces left in open bins at the end are repacked together with first-fit and reported as class 0.
        """
        open_bins: dict[int, list[Piece]] = {}
        free_tokens = self.capacity
        for piece in pieces:
            size_class = self.size_class(piece.length)
            if size_class == self.classes:
                if piece.length > free_tokens:
                    yield size_class, open_bins.pop(size_class)
                    free_tokens = self.capacity
                free_tokens -= piece.length
            open_bins.setdefault(size_class, []).append(piece)
            if size_class < self.classes and len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
        for mixed_bin in self._first_fit(
            [piece for open_bin in open_bins.values() for piece in open_bin]
        ):
            yield 0, mixed_bin

    def padding(self, n_tokens: int) -> int:
        """Return the number of pad tokens needed to reach capacity, or 0 for a power-of-two length, which can be batched as is."""
        return 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens

    def _first_fit(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        pieces = sorted(pieces, key=lambda piece: -piece.length)
        while pieces:
            packed = []
            remaining = []
            free_tokens = self.capacity
            for piece in pieces:
                if piece.length <= free_tokens:
                    packed.append(piece)
                    free_tokens -= piece.length
                else:
                    remaining.append(piece)
            yield packed
            pieces = remaining


def pack_documents(
    docs: DataFrame,
    encoder: WorkerSingleton[Encoder],
    packing: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenise and pack `docs`, returning one `SEQUENCE_SCHEMA` row per training sequence.

    `ids` holds little-endian 32-bit token ids, including padding. Every token of every input row ends up in exactly
    one piece. Null or empty text encodes to just the encoder's end id, long text is split into multiple pieces, and
    duplicate rows and null ids are packed like any other row. Extra columns are ignored, and empty input gives empty
    output. Sequence ids are unique but not consecutive. Each partition is sorted first, so task retries are
    deterministic.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    pad_bytes = np.array(packing.pad_id, TOKEN_ID).tobytes()

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in chunk_by_text_size(batches):
            ids, doc_offsets = encoder.get().encode(chunk["text"])
            for doc_id, tokens in zip(
                chunk["doc_id"].to_pylist(), np.split(ids, doc_offsets[1:-1])
            ):
                for start, length in packing.cut(len(tokens)):
                    yield Piece(
                        doc_id,
                        len(tokens),
                        start,
                        length,
                        tokens[start : start + length].tobytes(),
                    )

    def build_sequence_row(
        sequence_id: int, size_class: int, pieces: list[Piece]
    ) -> tuple:
        piece_metadata, offset = [], 0
        for piece in pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        ids = b"".join(piece.ids for piece in pieces) + pad_bytes * packing.padding(
            offset
        )
        return sequence_id, size_class, offset, ids, piece_metadata

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_sequences = enumerate(
            packing.fill(tokenize_and_split(batches)),
            start=TaskContext.get().partitionId() << 32,
        )
        rows = (
            build_sequence_row(sequence_id, *sequence)
            for sequence_id, sequence in indexed_sequences
        )
        for row_batch in batched(rows, max(1, _TOKENS_PER_BATCH // packing.capacity)):
            yield pa.record_batch(list(zip(*row_batch)), schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's slice of `ids` and its CRC-32 checksum."""
    bytes_per_token = TOKEN_ID.itemsize
    return (
        sequences.select("sequence_id", "size_class", "ids", F.inline("pieces"))
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, offset * {bytes_per_token} + 1, length * {bytes_per_token})"
            ),
        )
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "size_class",
            "ids",
        )
    )


def rebuild_padded_sequences(
    pieces: DataFrame, packing: HarmonicPacking = HarmonicPacking()
) -> DataFrame:
    """Rebuild sequences from the output of `unpack_sequences`, restoring `n_tokens` and the padded `ids`.

    Group size is bounded by the capacity. Extra columns are ignored, and empty input gives empty output.
    """
    pad_bytes = np.array(packing.pad_id, TOKEN_ID).tobytes()
    n_tokens = F.col("n_tokens")
    concat_ids_sql = "reduce(sort_array(collect_list(struct(offset, ids))), X'', (before, piece) -> concat(before, piece.ids))"
    padded_size = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(packing.capacity)
        * TOKEN_ID.itemsize
    )
    return (
        pieces.groupBy("sequence_id", "size_class")
        .agg(F.sum("length").alias("n_tokens"), F.expr(concat_ids_sql).alias("ids"))
        .withColumn("ids", F.rpad("ids", padded_size.cast("int"), F.lit(pad_bytes)))
    )
