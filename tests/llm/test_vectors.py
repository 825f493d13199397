"""Test product quantization and whitening against in-memory reference implementations, using synthetic vectors."""

import math
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shorelens.llm import queries, spectrum
from shorelens.llm.pivots import choose_pivots, find_nearest_entries, pivot_distances
from shorelens.llm.vector_codes import Codebooks, QuantizationConfig, compress_vectors
from shorelens.llm.vectors import QuantizationGrid, exact_product
from shorelens.llm.whitening import Whitening, fit_whitening
from shorelens.session import checkpoint_to_parquet
from tests.llm.corpus import write_corpus
from tests.support.rows import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def odd_vectors_dir(tmp_path_factory) -> str:
    """Write coarse embeddings with many ties, duplicate rows, null and duplicate IDs, null labels and invalid vectors."""
    vectors = (np.random.default_rng(0).integers(-3, 4, (600, 12)) / 1024).tolist()
    rows = [
        {"vec_id": 500 - i, "embedding": vector, "label": i % 3 or None}
        for i, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 5,
        *(
            [0.5] * 11 + [invalid_value]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [
        {"vec_id": -1000 - i, "embedding": vector, "label": 1}
        for i, vector in enumerate(invalid_vectors)
    ]
    rows += [
        rows[599],
        rows[599],
        rows[0] | {"vec_id": None},
        rows[1] | {"vec_id": -50},
    ]
    return write_corpus(tmp_path_factory.mktemp("vectors"), embeddings=rows)


@pytest.fixture(scope="module", params=["tiny_dir", "odd_vectors_dir"])
def vectors_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_valid_embeddings(data_dir: str) -> tuple[list[dict], np.ndarray]:
    rows = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    ).to_pylist()
    rows = [
        row
        for row in rows
        if len(row["embedding"] or []) > 5
        and np.isfinite(np.float64(row["embedding"])).all()
    ]
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"], row["embedding"]))
    return rows, np.array(
        [[math.floor(1024 * value) for value in row["embedding"]] for row in rows]
    )


def write_embeddings(tmp_path, vectors) -> str:
    rows = [
        {"vec_id": i, "embedding": list(vector), "label": 0}
        for i, vector in enumerate(vectors)
    ]
    return write_corpus(tmp_path, embeddings=rows)


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_codes_match_brute_force_quantization(spark, vectors_dir):
    rows, points = read_valid_embeddings(vectors_dir)
    codebook_values, distances = [], []
    for subvectors in np.split(points, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, centroids).argmin(
                axis=1
            )
            for cluster in set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codebook_values += centroids.ravel().tolist()
        distances.append(pairwise_squared_distances(subvectors, centroids))
    row_errors = np.min(distances, axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for row, error in zip(rows, row_errors):
        error_by_label[row["label"]] += error

    result_df = queries.vector_codes(spark, vectors_dir)
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    expected = [
        (row["vec_id"], bytes(code).hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(
            rows, np.argmin(distances, axis=2).T.tolist(), row_errors
        )
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])


@pytest.mark.parametrize(
    ("reach", "dimension"), [(2, 2), (5, 1), (300, 16), (2**28, 3)]
)
@pytest.mark.parametrize("n_pivots", [1, 16])
def test_pivot_pruning_preserves_nearest_centroid(reach, dimension, n_pivots):
    points = np.random.default_rng(reach).integers(-reach, reach, (3000, dimension))
    centroids = points[100:350] // 2
    pivots = choose_pivots(points[:100], n_pivots)
    nearest = find_nearest_entries(
        points, pivot_distances(points, pivots), centroids, pivots
    )
    assert (
        nearest.entries == pairwise_squared_distances(points, centroids).argmin(axis=1)
    ).all()
    assert (
        nearest.errors == pairwise_squared_distances(points, centroids).min(axis=1)
    ).all()


def test_pivot_pruning_skips_most_distance_evaluations_for_clustered_points():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (40, 16))[
        rng.integers(0, 40, 3000)
    ] + rng.integers(-30, 30, (3000, 16))
    pivots = choose_pivots(points[:256], 16)
    assert (
        find_nearest_entries(
            points, pivot_distances(points, pivots), points[:256], pivots
        ).evaluations.mean()
        < 256 / 10
    )


def test_fitted_codebooks_encode_and_decode_vectors(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(20, 7))
    embeddings = queries.read_table(
        spark, write_embeddings(tmp_path, vectors), "embeddings"
    )
    codebooks, codes_df = compress_vectors(
        embeddings, QuantizationConfig(parts=3, rounds=1)
    )
    assert [centroids.shape for centroids in codebooks.entries] == [
        (20, 2),
        (20, 2),
        (20, 3),
    ]
    assert_same_rows(codebooks.encode(embeddings.repartition(3)), rows_of(codes_df))
    decoded = [
        vector
        for _, vector in sorted(
            codes_df.select("vec_id", codebooks.decode("code")).collect()
        )
    ]
    assert np.abs(decoded - vectors).max() < 0.501 / 1024


def test_invalid_code_decodes_to_null(spark, tmp_path):
    embeddings = queries.read_table(
        spark, write_embeddings(tmp_path, [[1.0, 2.0], [3.0, 4.0]]), "embeddings"
    )
    codebooks, _ = compress_vectors(
        embeddings,
        QuantizationConfig(parts=2, rounds=0, grid=QuantizationGrid(scale=1, offset=9)),
    )
    expected = {
        None: None,
        b"": None,
        b"\1\0": [3.5, 2.5],
        b"\0\2": None,
        b"\0\0\0": None,
        b"\0\1": [1.5, 4.5],
    }
    codes_df = spark.createDataFrame([(code,) for code in expected], "code binary")
    for df in (codes_df, codes_df.coalesce(1)):
        assert dict(df.select("code", codebooks.decode("code")).collect()) == expected


@pytest.mark.parametrize("count", [0, 1, 30])
def test_reloaded_models_give_identical_results(spark, tmp_path, count):
    vectors = np.random.default_rng(0).normal(size=(30, 7))
    grid = QuantizationGrid(scale=500, offset=10**8)
    embeddings = queries.read_table(
        spark, write_embeddings(tmp_path, vectors), "embeddings"
    )
    train_df = embeddings.filter(f"vec_id < {count}")
    codebooks, _ = compress_vectors(
        train_df, QuantizationConfig(parts=3, entries=8, rounds=1, grid=grid)
    )
    for model, transform in (
        (codebooks, Codebooks.encode),
        (fit_whitening(train_df, 3, grid), Whitening.whiten),
    ):
        model_df = checkpoint_to_parquet(model.to_table(spark))
        results = transform(type(model).from_table(model_df), embeddings).collect()
        assert results == transform(model, embeddings).collect() and len(results) == (
            30 if count else 0
        )
        with pytest.raises(ValueError, match="exactly one"):
            type(model).from_table(
                model_df.union(model_df) if count else model_df.limit(0)
            )


def test_vector_too_large_for_exact_arithmetic_raises_overflow():
    with pytest.raises(OverflowError, match="smaller scale"):
        QuantizationGrid().points(pa.array([[1e30, 0.0]]))


@pytest.mark.parametrize("bits", [10, 29, 60])
def test_integer_matrix_product_is_exact_across_bit_widths(bits):
    left, right = np.random.default_rng(bits).integers(-(2**bits), 2**bits, (2, 6, 6))
    assert (
        exact_product(left, right) == left.astype(object) @ right.astype(object)
    ).all()


def test_whitening_matches_dense_eigendecomposition(spark, vectors_dir):
    rows, points = read_valid_embeddings(vectors_dir)
    n = len(rows)
    centred = points - points.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    result_df = queries.whitened_embeddings(spark, vectors_dir)
    expected = []
    for component in range(1, 9):
        eigenvector = eigenvectors[:, -component]
        variance = variances[-component]
        coordinates = (
            centred
            @ eigenvector
            * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            / math.sqrt(variance)
        )
        for row, point, whitened in zip(rows, points, coordinates.tolist()):
            deviation = int(((n * point - points.sum(axis=0)) ** 2).sum())
            explained_ratio = float(variance / variances.sum())
            expected.append(
                (row["vec_id"], component, n, deviation, whitened, explained_ratio, 0.0)
            )
    assert [dtype for _, dtype in result_df.dtypes[:7]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    assert_same_rows(
        result_df.drop("wide_deviation"),
        [dict(zip(result_df.columns, row)) for row in expected],
    )


def test_tied_variances_are_whitened_and_zero_variance_components_are_null(
    spark, tmp_path
):
    axes = np.eye(3, 5)
    rows = rows_of(
        queries.whitened_embeddings(spark, write_embeddings(tmp_path, [*axes, *-axes]))
    )
    assert Counter(row["component"] for row in rows) == dict.fromkeys(range(1, 6), 6)
    for row in rows:
        assert (row["whitened"] is None) == (row["component"] > 3) and row[
            "identity_error"
        ] < 1e-12
        assert row["explained"] == pytest.approx(1 / 3 if row["component"] <= 3 else 0)


def test_identical_vectors_share_a_code_and_whiten_to_null(spark, tmp_path):
    data_dir = write_embeddings(tmp_path, [[0.25, -0.5, 1, 2]] * 3)
    assert (
        queries.vector_codes(spark, data_dir).select("code", "error").collect()
        == [("00000000", 0)] * 3
    )
    whitened_df = queries.whitened_embeddings(spark, data_dir).select(
        "deviation", "whitened", "explained", "identity_error"
    )
    assert whitened_df.collect() == [(0, None, 0.0, 0.0)] * 12


def test_deviation_overflowing_int64_is_stored_in_wide_column(spark, tmp_path):
    rows = queries.whitened_embeddings(
        spark, write_embeddings(tmp_path, [[2.0**19], [-(2.0**19)]] * 4)
    ).collect()
    assert {(row.deviation, row.wide_deviation, abs(row.whitened)) for row in rows} == {
        (None, 2**64, 1.0)
    }


def test_whitening_model_is_independent_of_partitioning_and_offset(spark, tiny_dir):
    embeddings = queries.read_table(spark, tiny_dir, "embeddings")
    baseline = fit_whitening(embeddings, 2)
    variant = fit_whitening(
        embeddings.repartition(5), 2, QuantizationGrid(offset=10**8)
    )
    assert (
        baseline.components == variant.components
    ).all() and baseline.explained == variant.explained


@pytest.mark.parametrize("density", [0.15, 1])
def test_characteristic_polynomial_matches_faddeev_leverrier(
    spark, density, monkeypatch
):
    monkeypatch.setattr(spectrum, "_CELLS_PER_TASK", 1000)
    rng = np.random.default_rng(1)
    factor = (
        rng.integers(-(2**40), 2**40, (7, 9)) * (rng.random((7, 9)) < density)
    ).astype(object)
    matrix = factor.T @ factor
    product = np.zeros((9, 9), object)
    expected = [1]
    for k in range(1, 10):
        product = matrix @ (product + expected[-1] * np.eye(9, dtype=object))
        expected.append(-product.trace() // k)
    assert spectrum.characteristic_polynomial(spark, matrix) == expected


def test_isolates_repeated_close_and_small_roots():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 3, 0]
    polynomial = np.ones(1, object)
    for root in roots:
        polynomial = np.convolve(polynomial, np.array([1, -root], object))
    assert spectrum.count_roots_above(polynomial.tolist(), Fraction(64)) == 2
    for rank, root in enumerate(roots[:-1], start=1):
        assert abs(
            spectrum.isolate_root(polynomial.tolist(), rank) / root - 1
        ) <= Fraction(1, 2**spectrum.ROOT_BITS)


def test_eigenvalues_equal_in_double_precision_get_distinct_eigenvectors(spark):
    axes = np.array([[3, 4], [4, -3]], object)
    _, eigenvectors = spectrum.leading_eigenpairs(
        spark, axes.T @ np.diag([10**18 + 1, 10**18]).astype(object) @ axes, 2
    )
    assert np.abs(eigenvectors - axes / 5).max() < 1e-15
