import numpy as np
from pyspark.sql import functions as F

from lurescope.llm import nearest
from lurescope.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, part int, id string"


def frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in zip(ids, vectors)], SCHEMA)


def brute_force(vectors, queries, k=10):
    x = np.array(vectors)
    rows = []
    for q in queries:
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        others = [i for i in np.lexsort((np.arange(len(x)), distance)) if i != q][:k]
        rows += [(q, rank, int(i), distance[i]) for rank, i in enumerate(others, 1)]
    return rows


def clusters(n=6_000, dims=16):
    random = np.random.default_rng(2)
    return random.normal(size=(40, dims))[random.integers(0, 40, n)] + random.normal(size=(n, dims)) * 0.3


def test_whole_search_equals_brute_force(spark, monkeypatch):
    # With one part everything is compared; small blocks deal its rows and queries to many tasks.
    monkeypatch.setattr(nearest, "ROW_BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    vectors = clusters(500).tolist()
    vectors += [vectors[0]] * 200 + [vectors[100]] * 3
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("-inf")] * 16, [1.0], []]
    found = nearest_neighbours(frame(spark, vectors + odd), F.col("vec_id") % 10 == 0, parts=1)
    expected = brute_force(vectors, range(0, len(vectors), 10))
    rows = sorted(map(tuple, found.collect()))
    assert [r[:3] for r in rows] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in rows], [r[3] for r in expected], rtol=1e-14)


def test_learned_partitions_reach_recall(spark):
    vectors = clusters()
    expected = {r[:1] + r[2:3] for r in brute_force(vectors, range(0, len(vectors), 50))}
    table = frame(spark, vectors.tolist())
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()}
    assert len(found & expected) >= 0.9 * len(expected)
    index = nearest.fit_partitions(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), 16)
    assert index.visits < 8
    sizes = np.bincount(index.home(vectors), minlength=16)
    assert sizes.max() < 3 * sizes.mean()


def test_recall_on_the_given_vectors(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = table.orderBy("vec_id").collect()
    expected = {(rows[q].vec_id, rows[i].vec_id) for q, _, i, _ in brute_force([r.embedding for r in rows], range(0, len(rows), 100))}
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()}
    assert len(found & expected) >= 0.9 * len(expected)


def test_few_rows(spark):
    query = F.col("vec_id") == 0
    assert nearest_neighbours(frame(spark, []), query).count() == 0
    assert nearest_neighbours(frame(spark, [[1, 2]]), query).count() == 0
    assert nearest_neighbours(frame(spark, [[1, 2], [3, 4]], [None, None]), query).count() == 0
    assert [(r.rank, r.vec_id) for r in nearest_neighbours(frame(spark, [[1, 2], [3, 4], [1, 3]]), query).orderBy("rank").collect()] == [(1, 2), (2, 1)]
