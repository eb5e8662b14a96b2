from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import spectral
from starsift.llm.queries import whitened_embeddings
from starsift.llm.spectral import leading_eigenpairs, polar_factor
from starsift.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import sample_folder, read_sample_rows
from tests.support.compare import assert_same_rows, collect_rows, values

CLASHING_COLUMNS = [
    "n",
    "component",
    "whitened",
    "levels",
    "entry",
    "length",
    "count",
    "vector",
]
SPECTRA = {
    "even": np.arange(64.0),
    "close": 1 + 1e-9 * np.arange(40),
    "steep": 10.0 ** -np.arange(30),
    "tied": np.repeat([5.0, 2.0, 2.0, 0.0], 6),
    "signed": np.array([-3.0, 0, 3]),
    "flat": np.full(9, 7.0),
    "zero": np.zeros(4),
    "single": np.array([2.0]),
}


def make_vectors_table(rows, element_type=pa.float32()):
    columns = {"vec_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["embedding"] = pa.array([row[1] for row in rows], pa.list_(element_type))
    return pa.table(
        columns
        | dict.fromkeys(CLASHING_COLUMNS, pa.array(["own"] * len(rows), pa.string()))
    )


def brute_force(rows, num_components):
    valid_rows = [
        row
        for row in rows
        if row["embedding"]
        and all(c is not None and isfinite(c) for c in row["embedding"])
    ]
    quantized = [
        tuple(floor(64 * value) + 1_000_000 for value in row["embedding"])
        for row in valid_rows
    ]
    distinct_vectors = np.array(sorted(set(quantized)))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centered = (n * distinct_vectors - sums) / n
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / n)
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvectors))]
    )
    return [
        {
            "vec_id": row["vec_id"],
            "component": component,
            "n": n,
            "deviation": int(deviations @ deviations),
            "whitened": float(
                deviations
                / n
                @ eigenvectors[:, -component]
                / np.sqrt(variances[-component])
            ),
            "explained": float(variances[-component] / variances.sum()),
            "identity_error": 0.0,
        }
        for row, deviations in zip(valid_rows, n * np.array(quantized) - sums)
        for component in range(1, num_components + 1)
    ]


@pytest.mark.parametrize("rotated", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_exact_to_double_precision(name, rotated):
    spectrum, size = SPECTRA[name], len(SPECTRA[name])
    rotation = (
        np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]
        if rotated
        else np.eye(size)
    )
    matrix = (rotation * spectrum) @ rotation.T
    eigenvalues, eigenvectors = leading_eigenpairs((matrix + matrix.T) / 2, size + 1)
    tolerance = 1e-14 * max(np.linalg.norm(spectrum), 1)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() < tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() < 1e-14


@pytest.mark.parametrize("count", [2, 10, 256])
@pytest.mark.parametrize(
    "kind", ["one-hot", "outlier", "repeated dimensions", "fading dimensions"]
)
def test_decomposes_degenerate_covariances(kind, count):
    rng = np.random.default_rng(count)
    quantized = np.floor(8 * rng.standard_normal((count, 64)))
    vectors = {
        "one-hot": 64 * np.eye(64)[rng.integers(64, size=count)],
        "outlier": np.vstack([1e6 * quantized[:1], quantized[1:]]),
        "repeated dimensions": np.tile(quantized[:, :32], 2),
        "fading dimensions": quantized * np.geomspace(1, 1e-9, 64),
    }
    covariance = np.cov(vectors[kind].T, bias=True)
    eigenvalues, eigenvectors = leading_eigenpairs(covariance, 16)
    tolerance = 1e-14 * np.linalg.norm(covariance)
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(covariance)[::-1][:16]).max()
        < tolerance
    )
    assert (
        np.abs(covariance @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
    )


def test_polar_factor_matches_svd():
    left, _, right = np.linalg.svd(np.random.default_rng(6).standard_normal((20, 20)))
    assert (
        np.abs(
            polar_factor(left * np.geomspace(1, 1e-4, 20) @ right) - left @ right
        ).max()
        < 1e-11
    )


def test_rounding_noise_does_not_flip_upper_subspace_basis():
    first, second = (
        spectral._split(np.diag(np.arange(16.0)) + noise, 1e-9)[0]
        for noise in (1e-15, -1e-15)
    )
    assert np.allclose(first, second)


def test_subspaces_without_requested_components_are_not_split(monkeypatch):
    block_sizes, split = [], spectral._split
    monkeypatch.setattr(
        spectral,
        "_split",
        lambda block, noise: block_sizes.append(len(block)) or split(block, noise),
    )
    assert np.allclose(leading_eigenpairs(np.diag(np.arange(64.0)), 2)[0], [63, 62])
    assert block_sizes == [64, 32, 16, 8, 4, 2]


def test_sample_matches_local_eigendecomposition(spark):
    actual = whitened_embeddings(spark, sample_folder())
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_same_rows(actual, brute_force(read_sample_rows("embeddings"), 16), 1e-11)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(
    spark, like_a_cluster, tmp_path
):
    vectors = np.random.default_rng(7).uniform(-1, 1, (60, 5)).tolist()
    padded = [[*vector, 0.25] for vector in vectors]
    invalid = [None, [], *([*vectors[0], value] for value in (None, nan, inf, -inf))]
    table = make_vectors_table(
        [
            *enumerate(padded + invalid + [padded[0]] * 100),
            (None, padded[1]),
            (2, padded[2]),
            (2, padded[3]),
        ]
    )
    rejected = make_vectors_table([(900, [1.0, 2.0]), (901, [*vectors[0], 1e30])])
    pq.write_table(pa.concat_tables([table, rejected]), tmp_path / "embeddings.parquet")
    assert_same_rows(
        whitened_embeddings(spark, str(tmp_path)), brute_force(table.to_pylist(), 5)
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    table = make_vectors_table(list(enumerate(vectors)), pa.float64())
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
    assert values(whiten(spark.createDataFrame(table)), "embedding") == [
        vector and [] for vector in vectors
    ]


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    pq.write_table(
        make_vectors_table([(1, [-1e9]), (2, [0.0]), (3, [1e9])]),
        tmp_path / "embeddings.parquet",
    )
    assert values(whitened_embeddings(spark, str(tmp_path)), "vec_id", "deviation") == [
        (1, None),
        (2, 0),
        (3, None),
    ]


def test_whitens_tied_components_with_large_mean_and_preserves_other_columns(spark):
    corners = [[1e12 + (i >> bit & 1) for bit in range(4)] for i in range(16)]
    df = spark.createDataFrame(
        make_vectors_table(list(enumerate([*corners, None, [nan] * 4])), pa.float64())
    ).repartition(3)
    actual = collect_rows(whiten(df))
    coordinates = np.array([row["embedding"] for row in actual if row["vec_id"] < 16])
    assert np.abs(coordinates.T @ coordinates / 16 - np.eye(4)).max() < 1e-14
    assert [row["embedding"] for row in actual if row["vec_id"] >= 16] == [None, None]
    assert {row[name] for row in actual for name in CLASHING_COLUMNS} == {"own"}
    assert fit_whitening(df).identity_error(df.filter("vec_id < 8")) == pytest.approx(1)
