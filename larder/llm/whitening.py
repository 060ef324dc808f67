"""Principal components of vectors with unit variance, from a distributed covariance.

Spark adds up the sums and the centred products of all vectors. What is left is one matrix,
as wide as a vector, whose leading eigenvectors the calling process finds in four steps:
Householder reflections make it tridiagonal; counting sign changes (Sturm) brackets each
leading eigenvalue, which bisection narrows down; inverse iteration gives the vectors, made
orthogonal within clusters of close eigenvalues; the reflections turn them back. They then
go to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import read_table

SCALE = 64
SHIFT = 1_000_000
LARGEST = 2.0**34
COMPONENTS = 32
# Share of the total variance below which a direction holds rounding errors only.
LEAST_SHARE = 1e-13
# Eigenvalues closer than this share of the largest one have their vectors made orthogonal.
CLUSTER = 1e-3
BISECTIONS = 80
INVERSE_STEPS = 4


@dataclass(frozen=True)
class Whitening:
    """Exact sums of ``rows`` vectors, and the components with their share of the variance."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's coordinates along the components, with unit variance."""
        mean = np.array([s / self.rows for s in self.sums])
        return (vectors - mean) @ (self.components / np.sqrt(self.variances)[:, None]).T


def scaled(vector: str) -> Column:
    """Whole-number components; NULL when the vector or a component is NULL or not finite.

    So it is when a component reaches ``LARGEST``, whose sums would leave 64 bits.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long") + SHIFT)
    return F.when(sound, whole)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(
    vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double"
) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors: a matrix, however many rows there are.

    Each task adds up its own blocks; Spark adds up the cells of the tasks' matrices.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = np.atleast_2d(part(as_matrix(batch["vector"], width)))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "value"])

    cells = vectors.select("vector").mapInArrow(work, f"i int, j int, value {kind}").groupBy("i", "j")
    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    rows = cells.agg(F.sum(exact).alias("value")).collect()
    out = np.zeros((1 + max(r.i for r in rows), 1 + max(r.j for r in rows)), dtype=object)
    for r in rows:
        out[r.i, r.j] = int(r.value) if kind == "long" else r.value
    return out if kind == "long" else out.astype(np.float64)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder vectors of a symmetric matrix."""
    a = matrix.copy()
    n = len(a)
    mirrors = []
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        norm = np.linalg.norm(x)
        v = x
        v[0] += norm if x[0] >= 0 else -norm
        length = np.linalg.norm(v)
        v = v / length if length > 0 else np.zeros_like(v)
        mirrors.append(v)
        inner = a[k + 1 :, k + 1 :]
        p = inner @ v
        w = 2 * (p - (v @ p) * v)
        inner -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def eigenvalues_above(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues exceed it."""
    tiny = np.finfo(float).tiny * 4 / np.finfo(float).eps
    squares = np.append(0.0, off**2)
    count = np.zeros(len(at), dtype=int)
    q = np.ones(len(at))
    for d, s in zip(diagonal, squares):
        q = d - at - s / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q > 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.append(np.abs(off), 0.0) + np.append(0.0, np.abs(off))
    low = np.full(k, (diagonal - reach).min() - 1e-300)
    high = np.full(k, (diagonal + reach).max() * (1 + 1e-15) + 1e-300)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        more = eigenvalues_above(diagonal, off, middle) > np.arange(k)
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges; tiny pivots become ``least``."""
    n = len(diagonal)
    d, up, far = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i in range(n - 1):
        below = float(off[i])
        if abs(below) > abs(d[i]):
            d[i], below = below, d[i]
            up[i], d[i + 1] = d[i + 1], up[i]
            far[i], up[i + 1] = up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below / (d[i] if abs(d[i]) > least else least)
        d[i + 1] -= factor * up[i]
        up[i + 1] -= factor * far[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(n)):
        rest = x[i]
        if i + 1 < n:
            rest -= up[i] * x[i + 1]
        if i + 2 < n:
            rest -= far[i] * x[i + 2]
        x[i] = rest / (d[i] if abs(d[i]) > least else least)
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, as rows."""
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    scale = max(float(np.abs(values).max()), np.finfo(float).tiny)
    least = np.finfo(float).eps * scale
    vectors = np.zeros((k, len(matrix)))
    start = np.random.default_rng(1)
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * scale:
            cluster = i
        v = start.standard_normal(len(matrix))
        near = vectors[cluster:i]
        for _ in range(INVERSE_STEPS):
            v = solve_shifted(diagonal, off, value, v / np.linalg.norm(v), least)
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v = v - near.T @ (near @ v)
        vectors[i] = v / np.linalg.norm(v)
    for at in reversed(range(len(mirrors))):
        v = mirrors[at]
        vectors[:, at + 1 :] -= 2 * np.outer(vectors[:, at + 1 :] @ v, v)
    return values, vectors


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows that can be compared, and their width: the most common length, the longest of equals."""
    long_enough = vectors.where(F.size("vector") > 0).withColumn("width", F.size("vector"))
    common = long_enough.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 0
    return long_enough.where(F.col("width") == width).drop("width"), width


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all vectors of the most common length; ``None`` when there is no vector.

    ``vectors`` has a column ``vector`` of whole numbers. Directions in which the vectors do
    not differ are left out, so there can be fewer components than asked for.
    """
    rows, width = usable(vectors)
    if not width:
        return None
    count_and_sums = summed(rows, width, lambda x: np.append(len(x), x.sum(axis=0)), "long")[0].tolist()
    n, sums = count_and_sums[0], count_and_sums[1:]
    # Products around the nearest whole number to the mean are whole numbers, so their sums
    # are exact and do not depend on the order of the tasks; the rest is put right at the end.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    beside = np.array([(s - int(c) * n) / n for s, c in zip(sums, centre)])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(np.float64)
        return centred.T @ centred

    covariance = summed(rows, width, products) / n - np.outer(beside, beside)
    total = float(np.trace(covariance))
    if total <= 0:
        return Whitening(n, sums, np.empty((0, width)), np.empty(0), np.empty(0))
    values, found = leading_components(covariance, min(components, width))
    kept = values > LEAST_SHARE * total
    return Whitening(n, sums, found[kept], values[kept], values[kept] / total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def products(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return y.T @ y

    rows, width = usable(vectors)
    return float(np.abs(summed(rows, width, products) / model.rows - np.eye(len(model.variances))).max())


def squared_deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum over the dimensions of (rows * x - sum)**2, exactly; ``None`` beyond a 64-bit number."""
    largest = max(abs(int(v)) for v in (x.min(), x.max())) * model.rows + max(map(abs, model.sums))
    if largest < 2**62:
        apart = x * model.rows - np.array(model.sums, dtype=np.int64)
        if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62:
            return (apart**2).sum(axis=1).tolist()
    exact = ((x.astype(object) * model.rows - np.array(model.sums, dtype=object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact.tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Result: ``vec_id``,
    ``component`` from 1 by falling variance, ``n`` (vectors fitted), ``deviation`` (squared
    distance of ``n`` times the vector from the sum, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``. Repeated rows and ids count as
    often as they occur. Vectors that are NULL, empty or not of the most common length take
    no part. If all vectors are equal, or there are none, there is no component and no row.
    """
    columns = (
        "component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    model = learn_whitening(vectors, components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"vec_id {id_type}, {columns}")
    error = identity_error(vectors, model)
    k = len(model.variances)
    rows, width = usable(vectors)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = as_matrix(batch["vector"], width)
            each = np.repeat(np.arange(len(x)), k)
            size = len(each)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, model.rows, np.int64)),
                    pa.array(squared_deviations(x, model), pa.int64()).take(pa.array(each)),
                    pa.array(model.project(x).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(size, error)),
                ],
                names=["vec_id", *(c.split()[0] for c in columns.split(", "))],
            )

    return rows.select("vec_id", "vector").mapInArrow(work, f"vec_id {id_type}, {columns}")


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of all stored embeddings along their 32 leading components."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return whiten(vectors)
