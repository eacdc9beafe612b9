"""Test spectral divide and conquer against LAPACK, and whitening against a NumPy reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm.spectral import eigen_decomposition, polar_factor
from civiclake.llm.whitening import Whitening, deduplicate_vectors
from tests.llm.corpora import assert_other_columns_preserved, with_colliding_columns
from tests.support import make_df, get_physical_plan, collect_sorted

SPECTRA = {
    "spread": np.linspace(-3, 5, 40),
    "graded": 10.0 ** np.arange(-12, 4),
    "clustered": 1 + 1e-10 * np.arange(30),
    "repeated": np.repeat([0.0, 1.0, 2.0], 7),
    "one_direction": np.append(np.zeros(63), 1e200),
}


def make_embeddings_df(spark, vectors):
    rows = [
        (vec_id, None if vec is None else list(vec))
        for vec_id, vec in enumerate(vectors)
    ]
    return make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def assert_decomposes(matrix: np.ndarray) -> None:
    eigenvalues, eigenvectors = eigen_decomposition(matrix)
    tolerance = 1e-12 * np.abs(matrix).max(initial=0)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(matrix)), rtol=0, atol=1e-13
    )


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).standard_normal((20, 20))
    left, _, right = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), left @ right, atol=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
def test_edge_case_spectra_are_decomposed_to_double_precision(name):
    size = len(SPECTRA[name])
    rotation = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size))).Q
    assert_decomposes(rotation * SPECTRA[name] @ rotation.T)


@given(st.integers(0, 6), st.lists(st.integers(-1, 1), min_size=36, max_size=36))
def test_shifts_equal_to_an_eigenvalue_are_replaced(size, entries):
    matrix = np.reshape(entries, (6, 6))[:size, :size].astype(float)
    assert_decomposes(matrix + matrix.T)


@pytest.mark.parametrize("offset", [0, 1e12])
def test_whitening_matches_numpy_regardless_of_mean_offset(spark, offset):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((300, 6)) @ rng.uniform(-40, 40, (6, 6)))
    df = make_embeddings_df(spark, vectors + offset)
    model = Whitening.fit(df, max_components=4)
    variances, components = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = ((vectors - vectors.mean(axis=0)) @ components / np.sqrt(variances))[
        :, :1:-1
    ]
    actual = np.array([row.whitened for row in sorted(model.apply(df).collect())])
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-10
    )
    np.testing.assert_allclose(
        model.explained, variances[:1:-1] / variances.sum(), rtol=1e-12
    )
    assert model.identity_error(df) < 1e-12
    assert model.identity_error(
        make_embeddings_df(spark, 2 * vectors + offset)
    ) == pytest.approx(3)


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid = [[0.0, 0.0], [2.0, 0.0], [0.0, 4.0], [2.0, 4.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 5000,
        [None, 1.0],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1e300, 1.0],
    ]
    df = make_embeddings_df(spark, [*valid, *invalid])
    model = Whitening.fit(with_colliding_columns(df))
    assert (model.count, model.sums, list(model.variances)) == (4, [4, 8], [4, 1])
    whitened = [row.whitened for row in sorted(model.apply(df).collect())]
    assert whitened == [[-1, -1], [-1, 1], [1, -1], [1, 1], *[None] * len(invalid)]
    assert_other_columns_preserved(model.apply(with_colliding_columns(df)))
    assert get_physical_plan(model.apply(df)).count(") Exchange") == get_physical_plan(
        df
    ).count(") Exchange")


def test_fit_counts_duplicate_vectors_unless_deduplicated(spark):
    df = make_embeddings_df(spark, [[0.0]] * 9 + [[10.0], None])
    assert Whitening.fit(df).variances == pytest.approx([9])
    assert Whitening.fit(deduplicate_vectors(df)).variances == pytest.approx([25])


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.1 * i, 0.3 * i] for i in range(9)], 1),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, components):
    df = make_embeddings_df(spark, vectors)
    model = Whitening.fit(df)
    lengths = [
        len(vec) for (vec,) in collect_sorted(model.apply(df).dropna(), "whitened")
    ]
    assert (
        lengths == [components for vec in vectors if vec]
        and model.identity_error(df) < 1e-12
    )


def test_fit_raises_when_max_dimensions_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        Whitening.fit(make_embeddings_df(spark, [[1.0] * 9]), max_dimensions=8)


@pytest.mark.parametrize("count", [0, 1, 30])
def test_save_load_round_trip_is_exact(spark, tmp_path, count):
    vectors = np.random.default_rng(0).integers(2**52, 2**52 + 1000, (count, 4))
    df = make_df(spark, "embedding array<bigint>", [(vec,) for vec in vectors.tolist()])
    model = Whitening.fit(df, max_components=3)
    model.save(spark, tmp_path / "model")
    loaded = Whitening.load(spark, tmp_path / "model")
    np.testing.assert_equal(vars(loaded), vars(model))
    assert loaded.identity_error(df) < 1e-9
