import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galecast.llm.eigenpairs import largest_eigenpairs, minres
from galecast.llm.whitening import scaled_squared_deviation, fit_whitening
from tests.llm.texts import add_conflicting_columns

NAN, INF = float("nan"), float("inf")


def make_matrix_with_spectrum(eigenvalues: np.ndarray, seed: int = 0) -> np.ndarray:
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    return eigenvectors * eigenvalues @ eigenvectors.T


def make_embeddings_df(spark, vectors, partitions: int = 3):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return add_conflicting_columns(df.repartition(partitions))


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute whitened vectors and explained variance ratios from the full covariance matrix."""
    centred = vectors - vectors.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    top_variances = variances[::-1][:n_components]
    components = components[:, ::-1][:, :n_components]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(n_components)]
    )
    return (
        centred @ components / np.sqrt(top_variances),
        top_variances / variances.sum(),
    )


def assert_finds_top_eigenpairs(spectrum: np.ndarray, k: int, seed: int = 0) -> None:
    matrix = make_matrix_with_spectrum(spectrum, seed)
    eigenvalues, eigenvectors, residuals = largest_eigenpairs(
        matrix.__matmul__, len(matrix), k
    )
    tolerance = 1e-13 * spectrum.max()
    np.testing.assert_allclose(
        eigenvalues, np.sort(spectrum)[::-1][:k], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvalues * eigenvectors, axis=0).max()
        <= tolerance
        >= residuals.max()
    )


SPECTRA = {
    "nearly flat": np.linspace(1, 1.01, 400),
    "power law": 1 / np.arange(1, 401) ** 2,
    "twelve orders": np.logspace(0, -12, 12),
    "one outlier": np.append(1e6, np.linspace(1, 2, 300)),
    "ties across the cut": np.repeat([5.0, 3, 2, 1], [3, 20, 50, 100]),
    "tight cluster": np.append(1 + 1e-9 * np.arange(10), np.linspace(0, 0.99, 200)),
    "low rank": np.append([3.0, 2, 1], np.zeros(100)),
    "all equal": np.ones(50),
    "zero": np.zeros(20),
    "one dimension": np.ones(1),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    assert_finds_top_eigenpairs(SPECTRA[name], 8)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    st.integers(1, 120),
    st.integers(1, 10),
    st.sampled_from([0.1, 1, 3, 10]),
    st.integers(0, 10**6),
)
def test_finds_top_eigenpairs_for_random_spectra(size, k, power, seed):
    assert_finds_top_eigenpairs(
        np.random.default_rng(seed).random(size) ** power, k, seed
    )


def test_large_matrix_is_not_materialized():
    spectrum = 1 / np.arange(1, 20_001)
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return spectrum[:, None] * block

    np.testing.assert_allclose(
        largest_eigenpairs(multiply, len(spectrum), 8).values, spectrum[:8], rtol=1e-13
    )
    assert max(block_widths) <= 12 and len(block_widths) < 70


def test_exceeding_max_iterations_raises():
    with pytest.raises(ArithmeticError):
        largest_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["nearly flat"]).__matmul__,
            400,
            8,
            max_iterations=2,
        )


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = make_matrix_with_spectrum(np.linspace(-1, 2, 30))
    targets = np.random.default_rng(1).standard_normal((30, 3))
    targets[:, 2] = 0
    for target, solution in zip(targets.T, minres(matrix.__matmul__, targets, 5, 0).T):
        krylov = np.column_stack(
            [np.linalg.matrix_power(matrix, power) @ target for power in range(5)]
        )
        np.testing.assert_allclose(
            solution, krylov @ np.linalg.lstsq(matrix @ krylov, target)[0], atol=1e-10
        )


def test_whitening_matches_dense_reference_with_large_mean(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 6)) * np.arange(1, 7) + 1e7
    vectors[:100] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [None] + [1.0] * 5,
        [NAN] + [1.0] * 5,
        [INF] * 6,
        [-INF] * 6,
    ]
    df = make_embeddings_df(spark, vectors.tolist() + invalid_vectors, partitions=7)
    model = fit_whitening(df, 3, task_bytes=1000, fan_in=3)
    result_df = model.transform(df)
    actual = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    whitened, explained = reference_whitening(vectors, 3)
    np.testing.assert_allclose(actual[:300], whitened, atol=1e-7)
    np.testing.assert_allclose(model.explained, explained, rtol=1e-12)
    assert (
        model.n == 300
        and actual[300:] == [None] * len(invalid_vectors)
        and model.identity_error(result_df) < 1e-12
    )
    assert model.identity_error(result_df.filter("vec_id < 100")) == pytest.approx(1)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 0.0, 5.0], [3.0, 4.0, 5.0]], [[pytest.approx(-1)], [pytest.approx(1)]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors).withColumnRenamed("score", "whitened")
    model = fit_whitening(df, 8)
    assert [
        row.whitened for row in model.transform(df).orderBy("vec_id").collect()
    ] == expected
    assert model.identity_error(model.transform(df)) < 1e-12


def test_deviations_are_exact_or_null_on_overflow(spark):
    for large_value, expected in ((3_000_000_001, 3_000_000_001**2 + 1), (2**32, None)):
        df = spark.createDataFrame([([0, 1],), ([large_value, 2],)], "x array<long>")
        assert [
            row[0] for row in df.select(scaled_squared_deviation(df, "x")).collect()
        ] == [expected] * 2
