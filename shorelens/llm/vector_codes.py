"""Compress embeddings to one byte per subvector, using product quantisation in exact integer arithmetic.

Each subspace has a codebook, trained on all vectors with Lloyd's algorithm (k-means). Nearest-centroid search uses
fixed `pivots`: subvector-to-pivot distances are computed once and stored, so an iteration only recomputes the
centroid-to-pivot distances. Each iteration is a single scan in which tasks pre-aggregate their subvectors by centroid,
so vectors are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shorelens.functions.tensors import as_lists
from shorelens.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    build_struct_array,
)
from shorelens.llm.pivots import (
    NearestNeighbors,
    choose_pivots,
    find_nearest_entries,
    pivot_distances,
)
from shorelens.llm.vectors import QuantizationGrid, as_matrix, filter_valid_vectors
from shorelens.operators.joins import lookup_join
from shorelens.session import checkpoint_to_parquet

_CODEBOOK_SCHEMA = "start int, end int, entries array<array<bigint>>, pivots array<array<bigint>>, scale bigint, offset bigint"


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for splitting vectors into `parts` subvectors, each encoded as one of `entries` centroids.

    `pivots` affects performance only, never the results.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    pivots: int = 16
    grid: QuantizationGrid = QuantizationGrid()

    def __post_init__(self):
        if (
            self.parts < 1
            or not 1 <= self.entries <= 256
            or self.rounds < 0
            or self.pivots < 1
        ):
            raise ValueError(
                "Need parts >= 1, 1 to 256 entries, rounds >= 0 and pivots >= 1"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """The slice (`parts`), centroids (`entries`) and pivots of each subspace, with coordinates quantised on `grid`."""

    parts: tuple[slice, ...]
    entries: tuple[np.ndarray, ...]
    pivots: tuple[np.ndarray, ...]
    grid: QuantizationGrid

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load codebooks from a table produced by `to_table`."""
        rows = table.orderBy("start", "end").collect()
        if not rows or [row.start for row in rows] != [
            0,
            *(row.end for row in rows[:-1]),
        ]:
            raise ValueError(
                "The table must hold the parts of exactly one set of codebooks"
            )
        centroids, pivots = (
            tuple(
                np.array(row[name], np.int64).reshape(
                    len(row[name]), row.end - row.start
                )
                for row in rows
            )
            for name in ("entries", "pivots")
        )
        subspaces = tuple(slice(row.start, row.end) for row in rows)
        return cls(
            subspaces,
            centroids,
            pivots,
            QuantizationGrid(rows[0].scale, rows[0].offset),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per subspace. Store this table with the codes, which cannot be decoded without it."""
        rows = [
            (
                subspace.start,
                subspace.stop,
                centroids.tolist(),
                pivots.tolist(),
                self.grid.scale,
                self.grid.offset,
            )
            for subspace, centroids, pivots in zip(
                self.parts, self.entries, self.pivots
            )
        ]
        return spark.createDataFrame(rows, _CODEBOOK_SCHEMA)

    def encode(
        self, embeddings: DataFrame, carried: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode new vectors with these codebooks, in the same output format as `compress_vectors`."""
        valid_df, _ = filter_valid_vectors(embeddings, self.parts[-1].stop)
        return self._coded(self._measured(valid_df, carried))

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code, using the centres of its centroids' grid cells.

        Returns null if the code is null, has the wrong length, or contains an out-of-range centroid index.
        """

        @F.arrow_udf("array<float>")
        def rebuild(codes: pa.Array) -> pa.Array:
            complete_idx = np.flatnonzero(
                pc.binary_length(codes).fill_null(0).to_numpy() == len(self.parts)
            )
            indexes = flatten_binary_array(codes.take(complete_idx))[0].reshape(
                len(complete_idx), len(self.parts)
            )
            in_range = (indexes < len(self.entries[0])).all(axis=1)
            points = np.hstack(
                [
                    centroids[idx]
                    for centroids, idx in zip(self.entries, indexes[in_range].T)
                ]
            )
            positions = np.full(len(codes), -1)
            positions[complete_idx[in_range]] = np.arange(len(points))
            return self.grid.vectors(points).take(
                pa.array(positions, mask=positions < 0)
            )

        return rebuild(code)

    def digest(self) -> str:
        """Return the SHA-256 of all centroid values as comma-separated decimals, by subspace, centroid and position."""
        numbers = (str(value) for centroids in self.entries for value in centroids.flat)
        return sha256(",".join(numbers).encode()).hexdigest()

    def _measured(self, df: DataFrame, carried: Sequence[str]) -> DataFrame:
        """Return a struct of the `carried` columns and a `vector` struct of the quantised point and pivot distances."""

        @F.arrow_udf("point array<int>, to_pivots array<int>")
        def prepare_vectors(vectors: pa.Array) -> pa.Array:
            points = self.grid.points(vectors)
            distances = [
                pivot_distances(points[:, subspace], pivots)
                for subspace, pivots in zip(self.parts, self.pivots)
            ]
            return build_struct_array(
                point=as_lists(points.astype(np.int32)),
                to_pivots=as_lists(np.hstack(distances)),
            )

        return df.select(
            F.struct(*carried).alias("carried"),
            prepare_vectors("embedding").alias("vector"),
        )

    def _assign(
        self, vectors: pa.StructArray
    ) -> Iterator[tuple[np.ndarray, NearestNeighbors]]:
        """Yield the subvectors and their nearest centroids for each subspace, given `_measured` vectors."""
        points = as_matrix(vectors.field("point"))
        to_pivots = np.split(
            as_matrix(vectors.field("to_pivots")), len(self.parts), axis=1
        )
        for subspace, distances, centroids, pivots in zip(
            self.parts, to_pivots, self.entries, self.pivots
        ):
            subvectors = points[:, subspace].astype(np.int64)
            yield subvectors, find_nearest_entries(
                subvectors, distances, centroids, pivots
            )

    def _refined(self, prepared_df: DataFrame) -> "Codebooks":
        """Run one Lloyd iteration, moving each centroid to the mean of its assigned subvectors, rounded down."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Each row holds one centroid's component sums, followed by its count.
            totals = [
                np.zeros(np.add(centroids.shape, (0, 1)), np.int64)
                for centroids in self.entries
            ]
            for batch in filter(len, batches):
                for sums, (points, nearest) in zip(
                    totals, self._assign(batch["vector"])
                ):
                    np.add.at(
                        sums,
                        nearest.entries,
                        np.column_stack([points, np.ones(len(points), np.int64)]),
                    )
            flat_totals = np.concatenate(totals, axis=None)
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(flat_totals),
                    "total": flat_totals[flat_totals != 0],
                }
            )

        partial_sums = prepared_df.select("vector").mapInArrow(
            aggregate_partition, "cell bigint, total bigint"
        )
        # Safe to collect: the row count is bounded by the size of the codebooks.
        global_sums = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        end_offsets = np.cumsum(
            [centroids.size + len(centroids) for centroids in self.entries]
        )
        flat_totals = np.zeros(end_offsets[-1], np.int64)
        flat_totals[global_sums["cell"].to_numpy()] = global_sums["total"].to_numpy()

        new_centroids = []
        for centroids, totals in zip(
            self.entries, np.split(flat_totals, end_offsets[:-1])
        ):
            sums, counts = np.split(totals.reshape(len(centroids), -1), [-1], axis=1)
            new_centroids.append(
                np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
            )
        return replace(self, entries=tuple(new_centroids))

    def _coded(self, prepared_df: DataFrame) -> DataFrame:
        @F.arrow_udf("code binary, error bigint")
        def quantize(vectors: pa.Array) -> pa.Array:
            assignments = [nearest for _, nearest in self._assign(vectors)]
            indexes = np.column_stack(
                [nearest.entries for nearest in assignments]
            ).astype(np.uint8)
            codes = build_binary_array(
                indexes.ravel(), len(self.parts) * np.arange(len(vectors) + 1)
            ).cast(pa.binary())
            return build_struct_array(
                code=codes, error=sum(nearest.errors for nearest in assignments)
            )

        encoded_df = prepared_df.select(
            "carried", quantize.asNondeterministic()("vector").alias("coded")
        )
        return encoded_df.select("carried.*", "coded.*")


class CompressedVectors(NamedTuple):
    codebooks: Codebooks
    codes: DataFrame


def compress_vectors(
    embeddings: DataFrame,
    config: QuantizationConfig = QuantizationConfig(),
    carried: Sequence[str] = ("vec_id",),
) -> CompressedVectors:
    """Train codebooks on all `embeddings` and return each row's `carried` columns, `code` and squared `error`.

    Centroids are initialised from the vectors with the lowest `vec_id`, with null ids last and duplicate ids ordered by
    vector. With too few vectors, the codebooks have fewer centroids. Ties go to the lower centroid index, and a
    centroid with no assigned subvectors is unchanged. If the dimension does not divide evenly, subvector lengths differ
    by one.

    A row is dropped if its `embedding` is null or empty, contains a null or non-finite value, or does not have the most
    common length. Duplicate rows are all used for training and all returned. Other columns are ignored regardless of
    name, and empty input produces no codes and empty codebooks. A vector whose norm is too large for 64-bit distances
    on the grid (2^20 or more by default) raises an error.
    """
    valid_df, dimension = filter_valid_vectors(embeddings)
    seed_table = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
        .select("embedding")
        .toArrow()
    )
    seeds = (
        config.grid.points(seed_table["embedding"].combine_chunks())
        if dimension
        else np.zeros((0, 0), np.int64)
    )
    offsets = [dimension * i // config.parts for i in range(config.parts + 1)]
    subspaces = tuple(slice(*bounds) for bounds in pairwise(offsets))
    initial_centroids = tuple(
        np.ascontiguousarray(seeds[:, subspace]) for subspace in subspaces
    )
    pivots = tuple(
        choose_pivots(centroids, config.pivots) if dimension else centroids
        for centroids in initial_centroids
    )

    codebooks = Codebooks(subspaces, initial_centroids, pivots, config.grid)
    prepared_df = checkpoint_to_parquet(codebooks._measured(valid_df, carried))
    for _ in range(config.rounds if dimension else 0):
        codebooks = codebooks._refined(prepared_df)
    return CompressedVectors(codebooks, codebooks._coded(prepared_df))


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` over all rows with the same `label`. Null labels form one group."""
    checkpointed_df = checkpoint_to_parquet(codes)
    # Wrapping the join key in a struct makes the join null-safe while still letting Spark split skewed labels.
    keyed_df = checkpointed_df.withColumn("_label", F.struct("label"))
    totals = keyed_df.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return lookup_join(keyed_df, totals, "_label").drop("_label")
