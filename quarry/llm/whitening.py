"""Whitening of embedding vectors by their principal components.

Entries are put on an integer grid, so counts, sums and deviations are exact
whatever the order of the rows. The covariance of all vectors is added up in
one small matrix for each partition. Its eigenvectors come from spectral
divide and conquer: the polar decomposition of the shifted covariance (by the
dynamically weighted Halley iteration) tells the directions above the shift
from those below; each side is split again until single components are left.
Only these few vectors are sent back to the rows.

A vector takes part if it has as many entries as most others and each of them
is a finite number below 2**32 in size; the rest is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

#: An entry c stands at floor(GRID * c) + ORIGIN.
GRID, ORIGIN = 1024, 100_000
LARGEST = 2.0**32
COMPONENTS = 8
EPSILON = np.finfo(float).eps


def grid_vectors(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists are vectors of this width, and their places on the grid."""
    chosen = np.flatnonzero(pc.equal(pc.list_value_length(lists), width).fill_null(False))
    values = lists.take(pa.array(chosen)).flatten().cast(pa.float64()).fill_null(np.nan)
    entries = values.to_numpy(zero_copy_only=False).reshape(len(chosen), width)
    good = (np.abs(entries) < LARGEST).all(1)
    return chosen[good], np.floor(GRID * entries[good]).astype(np.int64) + ORIGIN


# ------------------------------------------------------------ eigenvectors


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the
    signs of the eigenvalues. An eigenvalue of zero stays in between."""
    x, low = a / np.linalg.norm(a), EPSILON
    size = len(a)
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack((np.sqrt(r) * x, np.eye(size))))
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        new = (new + new.T) / 2
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if 1 - low < 10 * EPSILON and np.linalg.norm(new - x) < np.cbrt(5 * EPSILON):
            return new
        x = new


def _range(projector: np.ndarray, size: int) -> np.ndarray:
    """An orthonormal basis of what a projector keeps."""
    basis = np.random.default_rng(size).standard_normal((len(projector), size))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ basis)
    return basis


def leading_eigenvectors(a: np.ndarray, count: int, scale: float | None = None) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix, as columns, that belong to the
    ``count`` largest eigenvalues, from the largest down."""
    size = len(a)
    scale = scale or np.linalg.norm(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if size == 1 or spread <= EPSILON * scale:
        return np.eye(size)[:, :count]
    # Some eigenvalues lie above the mean and some below; one that lies just
    # at the shift belongs to neither side, and another shift is taken.
    for step in (0.0, 0.11, -0.13, 0.23, -0.29, 0.37, -0.41, 0.53, -0.59):
        sign = polar_factor(a - (mean + step * spread) * np.eye(size))
        upper = round((size + np.trace(sign)) / 2)
        if 0 < upper < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-12 * size:
            break
    else:
        # All that is left to tell apart is rounding.
        return np.eye(size)[:, :count]
    found = []
    for side, dimensions in ((sign, upper), (-sign, size - upper)):
        if count > 0:
            basis = _range((side + np.eye(size)) / 2, dimensions)
            part = basis.T @ a @ basis
            found.append(basis @ leading_eigenvectors((part + part.T) / 2, count, scale))
            count -= dimensions
    return np.hstack(found)


# ------------------------------------------------------------ fit and apply


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors: sums of the grid places, components
    as columns, their variances and the variance of all dimensions together."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def explained(self) -> list[float | None]:
        """Each component's share of the variance; None if there is no variance."""
        return [float(v / self.total) if self.total > 0 else None for v in self.variances]


def fit_whitening(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all vectors of ``df``; None if there are none."""
    lists = df.select(F.col(f"`{vector}`").alias("vector"))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for width in pc.unique(pc.list_value_length(batch["vector"])).to_pylist():
                if width:
                    _, x = grid_vectors(batch["vector"], width)
                    own = found.setdefault(width, [0, np.zeros(width, np.int64)])
                    own[0] += len(x)
                    own[1] += x.sum(0)
        rows = [{"width": w, "n": n, "sums": s} for w, (n, s) in found.items() if n]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"width": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

    parts = materialize(lists.mapInArrow(moments, "width int, n long, sums array<long>"), "moments")
    most = parts.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return None
    width, n = most.width, most.n
    # One number for each dimension.
    by_dimension = parts.where(F.col("width") == width).select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    sums = [r.x for r in by_dimension.orderBy("at").collect()]
    mean = np.array([s / n for s in sums])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            off = grid_vectors(batch["vector"], width)[1] - mean
            total += off.T @ off
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["at", "row"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum(rows["row"].combine_chunks().flatten().to_numpy().reshape(-1, width), 0)
        return pa.table({"at": rows["at"][:1], "row": pa.array([total], pa.list_(pa.float64()))})

    schema = "at int, row array<double>"
    rows = lists.mapInArrow(scatter, schema).groupBy("at").applyInArrow(add, schema).collect()
    covariance = np.array([r.row for r in sorted(rows, key=lambda r: r.at)]) / n
    covariance = (covariance + covariance.T) / 2
    total = float(np.trace(covariance))
    found = leading_eigenvectors(covariance, min(components, width)) if total > 0 else np.eye(width)[:, :components]
    return Whitening(n, sums, found, np.einsum("ij,ik,kj->j", found, covariance, found), total)


def whiten(df: DataFrame, fit: Whitening, vector: str, into: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """The rows with a vector, with two new columns.

    ``into`` is the vector's place along each component, divided by the
    standard deviation there; it is NULL along components without variance.
    ``deviation`` is the exact sum over the dimensions of the squares of
    (n times the grid place minus the sum over all vectors), as a decimal.
    Columns that already have these names are replaced.
    """
    width = len(fit.sums)
    whole = [round(s / fit.n) for s in fit.sums]
    rest = [fit.n * m - s for m, s in zip(whole, fit.sums)]
    usable = fit.variances > fit.total * width * 4 * EPSILON
    scaled = fit.components[:, usable] / np.sqrt(fit.variances[usable])
    shared = df.sparkSession.sparkContext.broadcast((fit.n, np.array(whole), np.array(rest), np.array(fit.sums) / fit.n, usable, scaled))

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def place(lists: pa.Array) -> pa.Array:
        n, whole, rest, mean, usable, scaled = shared.value
        rows, x = grid_vectors(lists, len(mean))
        near = x - whole
        if near.size and float(np.abs(near).max()) ** 2 * len(mean) >= 2.0**62:
            near = near.astype(object)
        last = sum(int(r) ** 2 for r in rest)
        deviations = [n * n * int(a) + 2 * n * int(b) + last for a, b in zip((near * near).sum(1), near @ rest)]
        values = np.full((len(rows), len(usable)), np.nan)
        values[:, usable] = (x - mean) @ scaled
        flat = pa.array(values.ravel(), from_pandas=True)
        ends = pa.array(np.arange(len(rows) + 1) * len(usable), pa.int32())
        found = pa.StructArray.from_arrays(
            [pa.array(deviations, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, flat)], ["deviation", "whitened"]
        )
        at = np.full(len(lists), -1)
        at[rows] = np.arange(len(rows))
        return found.take(pa.array(at, mask=at < 0))

    others = [F.col(f"`{c}`") for c in df.columns if c not in (into, deviation)]
    placed = df.select(F.struct(*others).alias("row") if others else F.struct(F.lit(0)).alias("row"), place(F.col(f"`{vector}`")).alias("found"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in (into, deviation)]
    return placed.where("found is not null").select(*kept, F.col("found.whitened").alias(into), F.col("found.deviation").alias(deviation))


def identity_error(df: DataFrame, whitened: str, components: list[int]) -> float | None:
    """How far the covariance of the whitened vectors is from the identity at
    most, over the given components."""
    x = F.col(f"`{whitened}`")
    gaps = [F.abs(F.covar_pop(x[i], x[j]) - float(i == j)) for i in components for j in components if i <= j]
    return df.agg(F.array_max(F.array(*gaps)).alias("gap")).first().gap if gaps else None


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight leading components of all embeddings.

    One row for each vector and component. ``deviation`` is NULL where it
    exceeds a 64-bit integer; ``exact_deviation`` always has it. Tables
    without any vector give no rows.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    fit = fit_whitening(vectors, "embedding")
    if fit is None:
        return spark.createDataFrame(
            [], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
            "explained double, identity_error double, exact_deviation decimal(38,0)"
        )
    placed = materialize(whiten(vectors, fit, "embedding").drop("embedding"), "whitened")
    usable = np.flatnonzero(fit.variances > fit.total * len(fit.sums) * 4 * EPSILON)
    error = identity_error(placed, "whitened", usable.tolist())
    shares = F.array(*(F.lit(share).cast("double") for share in fit.explained))
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )
