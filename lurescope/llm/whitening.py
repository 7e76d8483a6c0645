"""Whitening of embeddings with an incremental eigendecomposition.

Every partition keeps the spectrum of the rows it has seen: their number, mean,
eigenvalues and eigenvectors.  New rows enter as centred rank-one updates.  The
new eigenvalues solve the secular equation between the old ones, and parts that
an update doesn't touch are deflated, so they stay as they are.  A batch of rows
is first reduced by QR to at most one row per dimension with the same scatter, so
long batches cost no more updates than short ones.  Two partitions' spectra
combine in the same way: one enters the other eigenvector by eigenvector.

The rounding of many updates is removed by one Rayleigh-Ritz step: the exact
covariance is summed up in the basis found, where it is almost diagonal, and its
eigenvectors turn the basis into the final components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table
from lurescope.session import write_and_read

#: Entries are counted in steps of ``1 / SCALE``, and shifted by ``SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Larger steps than this count as this many.
MOST = 1 << 40
#: Partial results that one task, or at the end the driver, combines.
FAN_IN = 32


def finite_vectors(rows: DataFrame, vector_col: str) -> tuple[Column, int]:
    """The condition for usable vectors, and their number of dimensions.

    A usable vector has finite entries only and the length that most such
    vectors have, the shorter one if two lengths are equally frequent.
    """
    vector = F.col(vector_col)
    whole = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    size = rows.where(whole).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims = size["size"] if size else 0
    return whole & (F.size(vector) == dims), dims


def steps(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as whole steps, one row each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.clip(np.floor(SCALE * values), -MOST, MOST).astype(np.int64) + SHIFT


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(row, row)``."""
    z = vectors.T @ row
    size = z @ z
    if size == 0:
        return values, vectors
    tiny = 1e-15 * max(values[-1], size)
    # Deflation: within equal eigenvalues any basis will do, so the row is turned onto the last of them.
    vectors = vectors.copy()
    z[np.abs(z) * np.sqrt(size) <= tiny] = 0
    active = np.flatnonzero(z)
    for i, j in zip(active, active[1:]):
        if values[j] - values[i] <= tiny:
            length = np.hypot(z[i], z[j])
            c, s = z[j] / length, z[i] / length
            vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
            z[i], z[j] = 0, length
    active = np.flatnonzero(z)
    d, z = values[active], z[active]
    if len(active) == 0:
        return values, vectors
    # One root lies between each value and the next; it is found as a distance from the nearer of the two.
    squares, here = z * z, np.arange(len(d))
    gap = np.diff(np.append(d, d[-1] + squares.sum()))
    near = here + ((1 + squares @ (1 / (d[:, None] - (d + gap / 2))) < 0) & (here < len(d) - 1))
    sign = np.where(near == here, 1.0, -1.0)
    poles, below = d[:, None] - d[near], here[:, None] <= here
    low, high = np.zeros(len(d)), np.where(here < len(d) - 1, gap / 2, gap)
    root = high / 2
    for _ in range(40):
        apart = poles - sign * root
        terms = squares[:, None] / apart
        value, slopes = 1 + terms.sum(0), terms / apart
        solved = np.abs(value) <= 1e-15 * (1 + np.abs(terms).sum(0))
        if solved.all():
            break
        left, right = (slopes * below).sum(0), (slopes * ~below).sum(0)
        low, high = np.where(sign * value < 0, root, low), np.where(sign * value < 0, high, root)
        # The next trial solves the equation with only the two neighbouring poles, fitted to the slopes here.
        to_left = np.where(near == here, -root, root - gap)
        to_right = to_left + gap
        c = value - to_left * left - to_right * right
        a, b = (to_left + to_right) * value - to_left * to_right * (left + right), to_left * to_right * value
        with np.errstate(all="ignore"):
            spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            trial = root + sign * np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        trial = np.where((trial > low) & (trial < high), trial, (low + high) / 2)
        root = np.where(solved, root, trial)
    apart = poles - sign * root
    # The row for which these roots are exact keeps the eigenvectors orthogonal.
    ratios = apart / np.where(np.eye(len(d), dtype=bool), -1.0, d[:, None] - d)
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratios, axis=1))), z)
    turned = exact[:, None] / apart
    turned /= np.sqrt((turned * turned).sum(0))
    values = values.copy()
    values[active] = d[near] + sign * root
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of some rows, the scatter as eigenvalues and eigenvectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add(self, n: int, mean: np.ndarray, scatter_rows: np.ndarray) -> None:
        """Take in ``n`` rows with this mean whose centred scatter is that of ``scatter_rows``."""
        apart = np.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)
        for row in (*scatter_rows, apart):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)


def combined(parts: DataFrame, add: Callable[[list[dict]], dict]) -> dict | None:
    """All rows of ``parts`` combined by ``add``, at most ``FAN_IN`` in one place at a time."""
    schema = parts.schema
    parts = write_and_read(parts.withColumn("part", F.monotonically_increasing_id()), "partial_sums")
    while (n := parts.count()) > FAN_IN:
        groups = -(-n // FAN_IN)
        numbered = parts.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(groups)))
        merged = numbered.groupBy("part").applyInArrow(
            lambda rows: pa.Table.from_pylist([add(rows.drop(["part"]).to_pylist())], rows.drop(["part"]).schema), schema)
        parts = write_and_read(merged.withColumn("part", F.monotonically_increasing_id()), "partial_sums")
    rows = [r.asDict() for r in parts.drop("part").collect()]
    return add(rows) if rows else None


def _merge_spectra(rows: list[dict]) -> dict:
    whole = None
    for r in rows:
        dims = len(r["mean"])
        part = Spectrum(r["n"], np.array(r["mean"]), np.array(r["values"]), np.array(r["vectors"]).reshape(dims, dims))
        if whole is None:
            whole = part
        else:
            whole.merge(part)
    return {"n": whole.n, "mean": whole.mean.tolist(), "values": whole.values.tolist(), "vectors": whole.vectors.ravel().tolist()} | {
        c: [sum(x) for x in zip(*(r[c] for r in rows))] for c in ("high", "low")}


def _merge_sums(rows: list[dict]) -> dict:
    return {"sums": np.sum([r["sums"] for r in rows], axis=0).tolist()}


def spectrum(vectors: DataFrame, dims: int) -> tuple[Spectrum, list[int]] | None:
    """The spectrum of all rows of ``vectors`` (one column of arrays) in steps, and their exact sums by dimension."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Spectrum.empty(dims)
        high, low = np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = steps(batch[0], dims)
            high, low = high + (x >> 20).sum(0), low + (x & (1 << 20) - 1).sum(0)
            mean = x.mean(0)
            rows = x - mean
            seen.add(len(x), mean, np.linalg.qr(rows, "r") if len(x) > dims else rows)
        if seen.n:
            fields = {"n": seen.n, "mean": seen.mean, "values": seen.values, "vectors": seen.vectors.ravel(), "high": high, "low": low}
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in fields.values()], list(fields))

    parts = vectors.mapInArrow(update, "n long, mean array<double>, values array<double>, vectors array<double>, high array<long>, low array<long>")
    found = combined(parts, _merge_spectra)
    if found is None:
        return None
    whole = Spectrum(found["n"], np.array(found["mean"]), np.array(found["values"]), np.array(found["vectors"]).reshape(dims, dims))
    return whole, [(h << 20) + l for h, l in zip(found["high"], found["low"])]


def covariance_in(vectors: DataFrame, dims: int, centre: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """The covariance of all rows, centred before multiplying, in the coordinates of ``basis``."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            y = (steps(batch[0], dims) - centre) @ basis
            sums += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()])], ["sums"])

    found = combined(vectors.mapInArrow(total, "sums array<double>"), _merge_sums)
    return np.array(found["sums"]).reshape(basis.shape[1], -1) / n


def whiten(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable vector's coordinates on the first principal components, scaled to unit variance.

    Returns ``(id, component, n, deviation, whitened, explained, identity_error)``
    with one row per vector and component.  ``deviation`` is the exact sum of
    ``(n * x - sum of all x) ** 2`` over the dimensions, null where it exceeds a
    long.  ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the result's covariance is from the identity.

    Vectors that are null, hold null or non-finite entries, or have another
    length than most are left out.  Repeated rows each count.  Components
    without variance (constant data, a single row) give no rows.
    """
    usable, dims = finite_vectors(rows, vector_col)
    spark, id_type = rows.sparkSession, rows.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = rows.where(usable).select(id_col, vector_col)
    found = spectrum(rows.select(vector_col), dims) if dims else None
    if found is None:
        return spark.createDataFrame([], schema)
    whole, sums = found
    n, centre = whole.n, np.array([s / whole.n for s in sums])

    # Rayleigh-Ritz: the exact covariance in the basis found is nearly diagonal; its eigenvectors finish the basis.
    basis = np.linalg.qr(whole.vectors[:, ::-1])[0]
    values, turn = np.linalg.eigh(covariance_in(rows.select(vector_col), dims, centre, basis, n))
    trace = values.sum()
    kept = np.flatnonzero(values[::-1] > 1e-12 * trace)[:components]
    if len(kept) == 0:
        return spark.createDataFrame([], schema)
    values, scaled = values[::-1][kept], (basis @ turn[:, ::-1][:, kept]) / np.sqrt(values[::-1][kept])
    error = float(np.abs(covariance_in(rows.select(vector_col), dims, centre, scaled, n) - np.eye(len(kept))).max())
    explained = values / trace
    exact_sums = np.array(sums, object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = steps(batch[1], dims)
            size = ((n * (x - centre)) ** 2).sum(1)
            if len(x) and size.max() < 4e18:
                # Every term and sum fits a long, so the remainder is exact even where ``n * x`` wraps around.
                wrapped = np.array([s % (1 << 64) for s in sums], np.uint64)
                apart = (np.uint64(n) * x.astype(np.uint64) - wrapped).view(np.int64)
                deviation = pa.array((apart * apart).sum(1))
            else:
                exact = [int(d) for d in ((n * x.astype(object) - exact_sums) ** 2).sum(1)]
                deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
            each = np.repeat(np.arange(len(x)), len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(each)), pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                 deviation.take(pa.array(each)), pa.array(((x - centre) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), error))], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whiten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of ``embeddings`` on their first eight whitened components."""
    return whiten(corpus_table(spark, data_dir, "embeddings"))
