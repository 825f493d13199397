"""K-nearest-neighbour search over vectors, without an all-pairs comparison.

Sampled pivots partition the space into Voronoi cells (Lu et al., 2012). Each vector first searches its own cell to get
an upper bound on its neighbour distances, then probes the other cells whose boundary lies within that bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shorelens.session import checkpoint

# Capped because the pivots are serialised with every task.
MAX_PIVOTS = 16_384
# Large cells are split into blocks of about this many vectors per join side, each handled by one task.
BLOCK_ROWS = 2_000
_ROWS_PER_PRODUCT = 256


def nearest_neighbours(
    items: DataFrame, count: int, reach: float = 1.0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the `count` nearest neighbours of each (`id`, `vector`) as (`id`, `rank_no`, `neighbour`, `distance`).

    Distances are Euclidean and always exact. With `reach` 1 the search is exact as well. A smaller value prunes cells
    whose boundary lies beyond that fraction of the distance bound; in high dimensions they rarely contain a neighbour.
    """
    # Duplicate vectors are queried once, and only as many copies as fit in a top-k list are kept as candidates.
    k = count + 1
    copy_no_expr = "row_number() OVER (PARTITION BY vector ORDER BY id) AS copy_no"
    capped = checkpoint(
        items.selectExpr("id", "vector", copy_no_expr).filter(f"copy_no <= {k}")
    )
    pivots = _sample_pivots(capped.filter("copy_no = 1"))
    references = checkpoint(
        capped.withColumn("cell", _candidate_cells(pivots, F.lit(0.0), k)[0])
    )
    queries = references.filter("copy_no = 1")

    own_cell_top_k = checkpoint(
        _top_k_neighbours(_search_cells(queries, references, k, block_rows), k)
    )
    bound = F.expr(f"coalesce(get(found, {count}).distance * {reach}D, double('inf'))")
    probes = queries.join(own_cell_top_k, "id").select(
        "id", "vector", _candidate_cells(pivots, bound, k).alias("cells")
    )
    other_cell_probes = checkpoint(
        probes.selectExpr(
            "id", "vector", "explode(slice(cells, 2, size(cells))) AS cell"
        )
    )
    candidates = own_cell_top_k.selectExpr("id", "inline(found)").union(
        _search_cells(other_cell_probes, references, k, block_rows)
    )

    neighbour_lists = queries.join(_top_k_neighbours(candidates, k), "id").select(
        "vector", "found"
    )
    exclude_self_expr = (
        f"slice(filter(found, other -> other.neighbour <> id), 1, {count})"
    )
    return (
        items.join(neighbour_lists, "vector")
        .selectExpr("id", f"posexplode({exclude_self_expr}) AS (position, other)")
        .selectExpr(
            "id", "position + 1 AS rank_no", "other.neighbour", "other.distance"
        )
    )


def _sample_pivots(vectors: DataFrame) -> np.ndarray:
    num_pivots = min(math.isqrt(vectors.count()), MAX_PIVOTS)
    return np.array(
        [
            row.vector
            for row in vectors.orderBy(F.xxhash64("id")).limit(num_pivots).collect()
        ],
        np.float64,
    )


def _candidate_cells(pivots: np.ndarray, bound: Column, k: int) -> Column:
    """Return each vector's own cell, followed by the other cells whose boundary is closer than `bound`."""

    def find_cells(vectors: np.ndarray, bounds: np.ndarray) -> pa.Array:
        sq_distances = _squared_distances(vectors, pivots)
        rows = np.arange(len(vectors))
        own_cell = sq_distances.argmin(axis=1)
        mask = np.zeros(sq_distances.shape, bool)
        if bounds.any():
            if len(pivots) >= k:
                # Pivots are data points too, so they bound the search even if the vector's own cell is nearly empty.
                bounds = np.minimum(
                    bounds, np.sqrt(np.partition(sq_distances, k - 1, axis=1)[:, k - 1])
                )
            pivot_distances = (
                np.sqrt(_squared_distances(pivots[own_cell], pivots))
                + np.finfo(float).eps
            )
            mask = (sq_distances - sq_distances[rows, own_cell, None]) / (
                2 * pivot_distances
            ) < bounds[:, None]
        mask[rows, own_cell] = True
        row_idx, cell_idx = np.nonzero(mask)
        sort_order = np.lexsort((cell_idx != own_cell[row_idx], row_idx))
        offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cell_idx[sort_order].astype(np.int32)
        )

    @F.arrow_udf("array<int>")
    def find_cells_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, bounds in batches:
            for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
                chunk = slice(start, start + _ROWS_PER_PRODUCT)
                yield find_cells(_to_matrix(vectors[chunk]), bounds[chunk].to_numpy())

    return find_cells_udf.asNondeterministic()("vector", bound)


def _search_cells(
    queries: DataFrame, references: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's `k` nearest reference vectors from every block of its `cell`."""

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {block_rows}) AS {alias}")
        )

    # Safe to broadcast: at most one row per pivot.
    block_counts = F.broadcast(
        count_blocks(queries, "n_across").join(
            count_blocks(references, "n_down"), "cell"
        )
    )

    def group_by_block(df: DataFrame, hash_col: str, replica_col: str):
        salted = df.join(block_counts, "cell").selectExpr(
            "id",
            "vector",
            "cell",
            f"pmod(xxhash64(id), n_{hash_col}) {hash_col}",
            f"explode(sequence(0, n_{replica_col} - 1)) {replica_col}",
        )
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid an ambiguous cogroup.
        return salted.toDF(*salted.columns).groupBy("cell", "across", "down")

    def search_block(left: pa.Table, right: pa.Table) -> pa.Table:
        query_idx = ref_idx = np.empty(0, int)
        distances = np.empty(0)
        if len(left) and len(right):
            query_matrix = _to_matrix(left["vector"].combine_chunks())
            ref_matrix = _to_matrix(right["vector"].combine_chunks())
            block_k = min(k, len(ref_matrix))
            query_idx = np.arange(len(query_matrix)).repeat(block_k)
            chunks = np.array_split(
                query_matrix, math.ceil(len(query_matrix) / _ROWS_PER_PRODUCT)
            )
            partial_orders = (
                _squared_distances(chunk, ref_matrix).argpartition(block_k - 1, axis=1)
                for chunk in chunks
            )
            ref_idx = np.concatenate(
                [order[:, :block_k].flatten() for order in partial_orders]
            )
            distances = np.linalg.norm(
                query_matrix[query_idx] - ref_matrix[ref_idx], axis=1
            )
        return pa.table(
            {
                "id": left["id"].take(query_idx),
                "distance": distances,
                "neighbour": right["id"].take(ref_idx),
            }
        )

    id_type = references.schema["id"].dataType.simpleString()
    cogrouped = group_by_block(queries, "across", "down").cogroup(
        group_by_block(references, "down", "across")
    )
    return cogrouped.applyInArrow(
        search_block, f"id {id_type}, distance double, neighbour {id_type}"
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    ranked = candidates.selectExpr(
        "*", "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS place"
    )
    sorted_neighbours = F.expr(
        "sort_array(collect_list(struct(distance, neighbour))) AS found"
    )
    return ranked.filter(f"place <= {k}").groupBy("id").agg(sorted_neighbours)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Shift to a nearby origin so the dot-product expansion stays numerically stable for nearly equal vectors.
    left, right = left - right[0], right - right[0]
    return np.maximum(
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T,
        0,
    )
