"""Approximate nearest neighbours in learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the
graph is cut into parts of equal size so that few links are cut.  A small neural
network then learns the part of a vector's neighbours.  It places every row in
its most probable part and sends each query to the most probable ones, where all
rows are compared exactly.  How many parts a query visits is set on the sample,
so that the result reaches a target recall: few where the data have clusters,
many where they have none.

Large parts, such as one with many copies of a vector, are dealt into blocks, and
so are their queries, so that no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table
from lurescope.llm.whitening import finite_vectors

#: Rows that the index is fitted on, at most.
SAMPLE = 10_000
#: Links of each sampled vector.
LINKS = 10
#: Rows and queries that are compared in one task, at most about.
ROW_BLOCK, QUERY_BLOCK = 16_384, 4_096


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of every row."""
    found, lengths = np.empty((len(x), k), np.int64), (x * x).sum(1)
    for a in range(0, len(x), 1000):
        apart = lengths - 2 * x[a: a + 1000] @ x.T
        apart[np.arange(len(apart)), np.arange(a, a + len(apart))] = np.inf
        found[a: a + 1000] = np.argpartition(apart, k - 1, 1)[:, :k]
    return found


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, passes: int = 20, slack: float = 1.05) -> np.ndarray:
    """A part for every row, none much larger than the mean, so that few links of ``graph`` cross parts.

    Halving along the widest direction gives a start (``parts`` is a power of
    two).  Rows then move to the part of most of their neighbours while it has room.
    """
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        halves = []
        for g in groups:
            centred = x[g] - x[g].mean(0)
            order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
            halves += [g[order[: len(g) // 2]], g[order[len(g) // 2:]]]
        groups = halves
    part = np.empty(len(x), np.int64)
    for i, g in enumerate(groups):
        part[g] = i
    room = int(np.ceil(len(x) / parts * slack))
    a, b = np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()
    random = np.random.default_rng(0)
    for _ in range(passes):
        linked = np.bincount(np.append(a, b) * parts + part[np.append(b, a)], minlength=len(x) * parts).reshape(-1, parts)
        best = linked.argmax(1)
        gain = linked.max(1) - linked[np.arange(len(x)), part]
        movers = np.flatnonzero((gain > 0) & (random.random(len(x)) < 0.6))
        sizes = np.bincount(part, minlength=parts)
        for i in movers[np.argsort(-gain[movers], kind="stable")]:
            if sizes[best[i]] < room:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's probability of holding a vector's neighbours."""

    scale: float
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x * self.scale @ self.weights[0] + self.weights[1], 0)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        sums = self.hidden(x) @ self.weights[2] + self.weights[3]
        odds = np.exp(sums - sums.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    @classmethod
    def fit(cls, x: np.ndarray, shares: np.ndarray, width: int = 128, passes: int = 15, rate: float = 2e-3) -> Router:
        """Learn ``shares``, the distribution over parts of each row's neighbours, by Adam steps on small batches."""
        random, dims = np.random.default_rng(0), x.shape[1]
        scale = 1 / max(float(np.sqrt((x * x).mean())), 1e-300)
        model = cls(scale, [random.normal(size=(dims, width)) * np.sqrt(2 / dims), np.zeros(width),
                            random.normal(size=(width, shares.shape[1])) * 0.01, np.zeros(shares.shape[1])])
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(passes):
            order = random.permutation(len(x))
            for rows in np.split(order, range(256, len(x), 256)):
                h = model.hidden(x[rows])
                wrong = (model.probabilities(x[rows]) - shares[rows]) / len(rows)
                back = (wrong @ model.weights[2].T) * (h > 0)
                step += 1
                for i, slope in enumerate((x[rows].T * scale @ back, back.sum(0), h.T @ wrong, wrong.sum(0))):
                    means[i] = 0.9 * means[i] + 0.1 * slope
                    squares[i] = 0.99 * squares[i] + 0.01 * slope * slope
                    model.weights[i] = model.weights[i] - rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
        return model


@dataclass
class Partitions:
    """A fitted index: the router, and the number of parts that a query visits."""

    router: Router
    visits: int

    def home(self, x: np.ndarray) -> np.ndarray:
        return self.router.probabilities(x).argmax(1)

    def visited(self, x: np.ndarray) -> np.ndarray:
        return np.argsort(-self.router.probabilities(x), axis=1, kind="stable")[:, : self.visits]

    @classmethod
    def fit(cls, x: np.ndarray, parts: int, recall: float) -> Partitions:
        """Learn ``parts`` partitions of the sample ``x``; a fifth of it is kept to set the number of visits."""
        graph = neighbour_graph(x, min(LINKS, len(x) - 1))
        part = balanced_parts(x, graph, parts)
        shares = np.bincount((np.arange(len(x))[:, None] * parts + part[graph]).ravel(), minlength=len(x) * parts).reshape(-1, parts) / graph.shape[1]
        shares = (shares + np.eye(parts)[part]) / 2
        learned = np.arange(len(x)) % 5 > 0
        index = cls(Router.fit(x[learned], shares[learned]), parts)
        home, order = index.home(x), index.visited(x[~learned])
        needed = np.argsort(order, axis=1)[np.arange(len(order))[:, None], home[graph[~learned]]]
        found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
        index.visits = int(np.searchsorted(found, recall)) + 1
        return index


def fit_partitions(vectors: DataFrame, dims: int, parts: int | None = None, recall: float = 0.95, sample: int = SAMPLE) -> Partitions | None:
    """Fit an index on at most ``sample`` rows of ``vectors`` (id, vector), a random choice that depends on ids only.

    By default the number of parts grows with the sample up to 32, with over
    300 sampled rows each.  Without vectors there is no index.
    """
    n = vectors.count()
    share = min(1.0, 1.1 * sample / max(n, 1))
    chosen = vectors.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))
    rows = chosen.toArrow()
    if rows.num_rows == 0:
        rows = vectors.limit(sample).toArrow()
    x = as_matrix(rows["vector"], dims)[np.argsort(rows["id"].to_numpy(), kind="stable")][:sample]
    if len(x) < 2:
        parts = 1
    parts = parts or 1 << min(5, max(0, int(np.log2(max(len(x) / 300, 1)))))
    if parts == 1:
        flat = [np.zeros((dims, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]
        return Partitions(Router(1.0, flat), 1) if len(x) else None
    return Partitions.fit(x, parts, recall)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> list[np.ndarray]:
    """``(query, row, distance)`` of each query's ``k`` nearest rows with another id, equal distances by id."""
    # Of equal rows only the first k + 1 can be among a query's k nearest.
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    _, same = np.unique(np.ascontiguousarray(rows + 0.0).view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel(), return_inverse=True)
    by_value = np.argsort(same, kind="stable")
    starts = np.searchsorted(same[by_value], same[by_value])
    kept = np.sort(by_value[np.arange(len(same)) - starts <= k])
    rows, row_ids = rows[kept], row_ids[kept]

    lengths = (rows * rows).sum(1)
    found = []
    for a in range(0, len(queries), 256):
        some, ids = queries[a: a + 256], query_ids[a: a + 256]
        sizes = (some * some).sum(1)
        rough = sizes[:, None] + lengths - 2 * some @ rows.T
        rough[ids[:, None] == row_ids] = np.inf
        # Products round; whatever may be among the nearest is measured exactly.
        limit = np.partition(rough, min(k, len(rows)) - 1, 1)[:, min(k, len(rows)) - 1]
        q, r = np.nonzero((rough <= (limit + 1e-12 * (sizes + lengths.max()))[:, None]) & (rough < np.inf))
        distance = np.concatenate([np.sqrt(((some[q[i: i + 65_536]] - rows[r[i: i + 65_536]]) ** 2).sum(1)) for i in range(0, max(len(q), 1), 65_536)])
        order = np.lexsort((row_ids[r], distance, q))
        q, r, distance = q[order], r[order], distance[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((ids[q[best]], row_ids[r[best]], distance[best]))
    return [np.concatenate(x) for x in zip(*found)]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       parts: int | None = None, recall: float = 0.95) -> DataFrame:
    """``(query_id, rank, id, score)``: for every row under ``is_query`` its ``k`` nearest other rows.

    ``score`` is the Euclidean distance in double precision; equal ones are
    ranked by id.  ``recall`` is the share of true neighbours aimed at.  Ids are
    whole numbers; rows that share one are never each other's neighbours.  Rows
    without an id, and vectors that are null, zero, hold null or non-finite
    entries or have another length than most, take no part.  A query gets fewer than ``k`` rows only if fewer are in reach; an empty table gives an empty result.
    """
    usable, dims = finite_vectors(vectors, vector_col)
    usable &= F.exists(F.col(vector_col), lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks"))
    result = f"query_id long, rank int, `{id_col}` long, score double"
    index = fit_partitions(rows.select("id", "vector"), dims, parts, recall) if dims else None
    if index is None:
        return vectors.sparkSession.createDataFrame([], result)

    @F.arrow_udf("int")
    def home(x: pa.Array) -> pa.Array:
        return pa.array(index.home(as_matrix(x, dims)), pa.int32())

    @F.arrow_udf("array<int>")
    def visited(x: pa.Array) -> pa.Array:
        return pa.array(list(index.visited(as_matrix(x, dims)).astype(np.int32)), pa.list_(pa.int32()))

    placed = rows.select("id", "vector", home("vector").alias("part"))
    asked = rows.where("asks").select("id", "vector", F.explode(visited("vector")).alias("part"))
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / ROW_BLOCK).cast("int").alias("row_blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "part")
    blocks = F.broadcast(blocks)

    def dealt(block_count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(block_count)).cast("int")

    def every(block_count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(block_count) - 1))

    rows = placed.join(blocks, "part").select("part", dealt("row_blocks").alias("row_block"), every("query_blocks").alias("query_block"),
                                              "id", "vector", F.lit(False).alias("asks"))
    queries = asked.join(blocks, "part").select("part", every("row_blocks").alias("row_block"), dealt("query_blocks").alias("query_block"),
                                                "id", "vector", F.lit(True).alias("asks"))

    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        x, ids = as_matrix(block["vector"], dims), block["id"].to_numpy()
        if asks.all() or not asks.any():
            return found_schema.empty_table()
        return pa.table(nearest(x[asks], ids[asks], x[~asks], ids[~asks], k), schema=found_schema)

    found_schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()})
    found = rows.unionAll(queries).groupBy("part", "row_block", "query_block").applyInArrow(search, "query_id long, id long, score double")
    found = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score, id)")).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth row of ``embeddings``."""
    return nearest_neighbours(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
