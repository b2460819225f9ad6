import numpy as np
import pytest

from tidemark.llm import whitening
from tidemark.llm.whitening import Spectrum


def scatter(x):
    x = x - x.mean(0)
    return x.T @ x


def assert_spectrum(found, x):
    expected = scatter(x)
    assert found.n == len(x) and np.allclose(found.mean, x.mean(0))
    assert (np.diff(found.values) >= 0).all()
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(x.shape[1]), atol=1e-10)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, expected, atol=1e-9 * max(1, np.abs(expected).max()))


@pytest.mark.parametrize("kind", ["random", "repeated", "few directions", "constant", "equal spread", "far apart"])
def test_rank_one_updates_equal_a_full_decomposition(kind):
    random = np.random.default_rng(3)
    x = random.normal(size=(60, 9))
    x = {"random": x, "repeated": x[random.integers(0, 4, 60)], "few directions": x[:, :2] @ random.normal(size=(2, 9)),
         "constant": np.full((60, 9), 7.0), "equal spread": np.tile(np.r_[np.eye(9), -np.eye(9)], (3, 1)),
         "far apart": x * np.logspace(0, 6, 9)}[kind]

    def spectrum(rows):
        found = Spectrum(0, np.zeros(9), np.zeros(9), np.eye(9))
        for row in rows:
            found = found.add(row)
        return found

    assert_spectrum(spectrum(x), x)
    assert_spectrum(spectrum(x[:13]).combine(spectrum(x[13:14])).combine(spectrum(x[14:])), x)


def plain(rows):
    """The expected output by numpy's own decomposition, up to the sign of each component."""
    kept = [(i, np.floor(64 * np.array(v, float)).astype(int) + 1_000_000) for i, v in rows
            if v and all(c is not None and np.isfinite(c) for c in v)]
    points = np.unique([x for _, x in kept], axis=0)
    n, sums = len(points), points.sum(0)
    values, vectors = np.linalg.eigh(scatter(points) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    return {(str(i), k + 1, n, int(((n * x - sums) ** 2).sum()), round(values[k] / values.sum(), 9),
             round(abs(float((x - sums / n) @ vectors[:, k])) / values[k] ** 0.5, 6))
            for i, x in kept for k in range(min(16, int((values > 1e-9 * values[0]).sum())))}


def test_whitened_table_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "POINTS_PER_TASK", 20)
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    random = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate((random.normal(size=(300, 20)) * np.arange(1, 21)).tolist())]
    rows += [(1000, rows[0][1]), (1000, rows[0][1]), (None, rows[1][1]), (1001, None), (1002, []), (1003, [None] + [0.0] * 19),
             (1004, [float("nan")] + [0.0] * 19), (1005, [float("inf")] + [0.0] * 19), (1006, [-0.01] * 20)]
    df = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "vec_id long, embedding array<double>, x int, n double")
    vectors = whitening.whole_numbers(df, "vec_id", "embedding")
    got = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    assert {(str(r.vec_id), r.component, r.n, r.deviation, round(r.explained, 9), round(abs(r.whitened), 6)) for r in got} == plain(rows)
    assert len(got) == 16 * 304 and 0 <= got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [5.0, 2.0])]])
def test_tables_without_spread_have_no_components(spark, rows):
    vectors = whitening.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    got = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    assert len(got) == (2 if rows and rows[-1][1][0] == 5 else 0)
    assert all(round(abs(r.whitened), 9) == 1 and r.explained == 1 for r in got)


def test_deviations_are_exact_or_null():
    x = np.array([[1 << 40, 0], [3, 0]])
    assert whitening.deviations(x, 2, [3, 0]) == [None, 9]
