import numpy as np
import pytest

from lurescope.llm import whitening
from lurescope.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_rank_one_updates_follow_the_scatter():
    random = np.random.default_rng(0)
    rows = np.concatenate([random.normal(size=(60, 9)) * np.arange(1, 10) + 1e5, np.full((5, 9), 7.0), np.eye(9), np.eye(9)])
    seen = Spectrum.empty(9)
    for row in rows:
        seen.add(1, row, np.zeros((0, 9)))
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    assert np.allclose(seen.vectors * seen.values @ seen.vectors.T, scatter, rtol=0, atol=1e-12 * np.trace(scatter))
    assert np.allclose(seen.vectors.T @ seen.vectors, np.eye(9), atol=1e-13)


@pytest.mark.parametrize("fan_in", [32, 2])
def test_equals_direct_decomposition(spark, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(500, 12)) * np.linspace(0.05, 0.3, 12)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150 + [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5, []]
    rows = whiten(frame(spark, vectors).repartition(7)).toPandas()
    x = np.floor(1024 * np.array(vectors[:650], np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 650 * 8 and set(rows.n) == {650}
    assert (rows.identity_error < 1e-9).all()
    for c in range(1, 9):
        part = rows[rows.component == c].sort_values("vec_id")
        expected = centred @ directions[:, -c] / np.sqrt(values[-c])
        assert np.allclose(np.abs(part.whitened), np.abs(expected), atol=1e-9)
        assert abs(part.whitened @ expected) == pytest.approx(n)
        assert part.explained.iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-12)
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_odd_tables(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [None, []])).count() == 0
    assert whiten(frame(spark, [[1, 2]])).count() == 0
    assert whiten(frame(spark, [[1, 2]] * 5)).count() == 0
    line = whiten(frame(spark, [[1, 2], [2, 4], [3, 6]])).collect()
    assert [r.component for r in line] == [1] * 3
    huge = whiten(frame(spark, [[1e30, 0], [0, 0], [0, 1]])).collect()
    assert [r.deviation for r in huge] == [None] * 6 or all(r.deviation is None or r.deviation >= 0 for r in huge)
