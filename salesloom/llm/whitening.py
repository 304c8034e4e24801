"""Whitening of embeddings through singular values.

Whitened components are uncorrelated and have unit variance.  They come from
the singular values and right singular vectors of the centred rows:

1. Blockwise QR: each task reduces its rows to a triangle with the same
   products, and triangles are stacked and reduced again, a few at a time,
   until one is left.  No covariance is formed, so small variances keep
   their digits.
2. Householder reflections turn that triangle into a bidiagonal matrix.
3. Shifted quotient-difference sweeps (dqds) find its singular values, each
   to high relative accuracy.
4. A twisted factorisation at each singular value gives its vector.

Entries are counted in whole ``1 / SCALE`` steps, so sums are exact, and
each distinct vector counts once, so copies don't weigh more.  Rows of
different lengths are whitened apart from each other.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm.batches import table
from salesloom.sources.warehouse import checkpoint_root

SCALE = 256
COMPONENTS = 4
# Triangles stacked by one task.
FAN_IN = 16
# Larger entries, in steps, would not be exact in sums of doubles.
LARGEST = 1 << 40
EPS = np.finfo(float).eps
# Relative distance below which singular values count as a cluster.
CLUSTER = 1e-3


def _reflect(rows: np.ndarray, x: np.ndarray) -> None:
    """Apply to ``rows``, from the left, the Householder reflection that
    turns ``x`` into a multiple of the first unit vector."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    if size := np.linalg.norm(v):
        v /= size
        rows -= 2 * np.outer(v, v @ rows)


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of an upper bidiagonal matrix with the
    singular values of the square ``matrix``, and the orthogonal matrix that
    turns its right singular vectors into those of ``matrix``."""
    work, right = matrix.copy(), np.eye(len(matrix))
    for k in range(len(work)):
        _reflect(work[k:, k:], work[k:, k].copy())
        if k + 2 < len(work):
            x = work[k, k + 1:].copy()
            _reflect(work[k:, k + 1:].T, x)
            _reflect(right[:, k + 1:].T, x)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One shifted quotient-difference sweep and the least pivot, or None if
    the shift exceeds the least eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i in range(len(e)):
        if d < 0:
            return None
        pivot = d + e[i]
        ratio = q[i + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, highest
    first."""
    # A zero on the diagonal would stop the sweeps; far below rounding, it
    # may as well be a tiny number.
    floor = (np.abs(diagonal).max(initial=0) + np.abs(above).max(initial=0)) * EPS * 1e-6
    if not floor:
        return np.zeros(len(diagonal))
    q, e = np.maximum(np.abs(diagonal), floor) ** 2, above ** 2
    q, e, shifted, least, found = q.tolist(), e.tolist(), 0.0, 0.0, []
    while q:
        if not e or e[-1] <= EPS ** 2 * (q[-1] + shifted):
            found.append(q.pop() + shifted)
            e = e[:len(q) - 1] if q else e
            least = 0.0
            continue
        for share in (0.99, 0.5, 0.1, 0.0):
            if swept := _sweep(q, e, share * least):
                q, e, least_now = swept
                shifted, least = shifted + share * least, max(least_now, 0.0)
                break
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector for a squared singular value: factorise
    from both ends, and join where the remainder is least."""
    size = len(diagonal)
    tiny = max(np.abs(diagonal).max() ** 2, value) * EPS ** 3 or 1e-300
    down, down_l, s = np.empty(size), np.zeros(size), np.empty(size)
    up_l, p = np.zeros(size), np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        down[i] = diagonal[i] ** 2 + s[i] or tiny
        down_l[i] = diagonal[i] * above[i] / down[i]
        s[i + 1] = above[i] ** 2 * s[i] / down[i] - value
    p[-1] = diagonal[-1] ** 2 - value
    for i in range(size - 2, -1, -1):
        pivot = above[i] ** 2 + p[i + 1] or tiny
        up_l[i] = diagonal[i] * above[i] / pivot
        p[i] = diagonal[i] ** 2 * p[i + 1] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(size)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down_l[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -up_l[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, the highest of them that
    rounding could not have made, and their right singular vectors as
    columns."""
    diagonal, above, right = bidiagonalised(triangle)
    values = squared_singular_values(diagonal, above)
    kept = values[:components]
    kept = kept[kept > (EPS * len(values)) ** 2 * values[0]]
    product = np.diag(diagonal ** 2 + np.append(0, above ** 2)) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    found: list[np.ndarray] = []
    for nth, value in enumerate(kept):
        z = twisted_vector(diagonal, above, value)
        near = [v for v, other in zip(found, kept) if other - value <= CLUSTER * value]
        if near:
            # The vectors of a cluster are determined only together: iterate
            # at right angles to those already found.
            near, shift = np.array(near), product - value * (1 + 4 * EPS) * np.eye(len(product))
            z = np.random.default_rng(nth).standard_normal(len(z))
            for _ in range(4):
                z -= near.T @ (near @ z)
                z = np.linalg.solve(shift, z / np.linalg.norm(z))
                z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near.T @ (near @ z)
            z /= np.linalg.norm(z)
        found.append(z)
    return values, kept, right @ np.array(found).reshape(len(kept), len(values)).T


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(fit: DataFrame) -> tuple[int, int, list[int]]:
    """The number of vectors, of tasks that hold any, and exact sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                count += batch.num_rows
                sums = sums + _matrix(batch.column(0)).sum(axis=0).astype(object)
        if count:
            yield pa.record_batch({"task": [TaskContext.get().partitionId()], "n": [count],
                                   "sums": pa.array([[Decimal(int(s)) for s in sums]], pa.list_(pa.decimal128(38, 0)))})

    parts = fit.mapInArrow(add, "task long, n long, sums array<decimal(38,0)>")
    rows = (parts.select("task", "n", F.posexplode("sums")).groupBy("pos")
            .agg(F.max("task").alias("task"), F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect())
    return rows[0].n, rows[0].task + 1, [int(r.total) for r in rows]


def _triangle(fit: DataFrame, mean: np.ndarray, tasks: int) -> np.ndarray:
    """The triangle of a QR factorisation of all centred vectors."""
    size = len(mean)

    def as_row(part: int, r: np.ndarray) -> dict:
        return {"part": pa.array([part], pa.int64()), "r": pa.array([r.ravel()], pa.list_(pa.float64()))}

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, _matrix(batch.column(0)) - mean]), mode="r")
        yield pa.record_batch(as_row(TaskContext.get().partitionId(), r))

    triangles = fit.mapInArrow(reduced, "part long, r array<double>").where("size(r) > 0")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)

        def stacked(key: tuple, group: pa.Table) -> pa.Table:
            rows = [np.array(r).reshape(-1, size) for r in group["r"].to_pylist()]
            return pa.table(as_row(key[0].as_py(), np.linalg.qr(np.vstack(rows), mode="r")))

        triangles = (triangles.withColumn("part", F.col("part") % tasks).groupBy("part")
                     .applyInArrow(stacked, "part long, r array<double>"))
    r = np.array(triangles.first().r).reshape(-1, size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row the squared distance of n times the row from the sums, exact;
    NULL where it exceeds a long."""
    if not len(rows):
        return []
    if len(sums) * (n * int(np.abs(rows).max()) + max(map(abs, sums))) ** 2 < 1 << 63:
        return ((n * rows - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = ((n * rows.astype(object) - np.array(sums, object)) ** 2).sum(axis=1).tolist()
    return [d if d < 1 << 63 else None for d in exact]


def _identity_error(fit: DataFrame, project) -> float:
    """How far the covariance of the fitted rows' components is from the
    identity matrix, at its worst entry."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                w = np.column_stack([np.ones(batch.num_rows), project(_matrix(batch.column(0)))])
                yield pa.record_batch({"m": pa.array([(w.T @ w).ravel()], pa.list_(pa.float64()))})

    rows = (fit.mapInArrow(moments, "m array<double>").select(F.posexplode("m"))
            .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    m = np.array([r.total for r in rows])
    m = m.reshape(int(len(m) ** 0.5), -1) / m[0]
    return float(np.abs(m[1:, 1:] - np.outer(m[0, 1:], m[0, 1:]) - np.eye(len(m) - 1)).max())


def _whiten_length(rows: DataFrame, fit: DataFrame, components: int) -> DataFrame:
    """``whiten`` for vectors ``x`` of one length."""
    n, tasks, sums = _totals(fit)
    mean = np.array([s / n for s in sums])
    values, kept, directions = principal_directions(_triangle(fit, mean, tasks), components)
    turn = directions / np.sqrt(kept / n)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ turn

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def whitened(x: pa.Array) -> pa.Array:
        matrix = _matrix(x)
        return pa.StructArray.from_arrays([pa.array(_deviations(matrix, n, sums), pa.int64()),
                                           pa.array(list(project(matrix)), pa.list_(pa.float64()))], names=["deviation", "whitened"])

    explained = F.array(*[F.lit(float(v)) for v in kept / values.sum()]) if len(kept) else F.expr("CAST(array() AS array<double>)")
    error = _identity_error(fit, project) if len(kept) else None
    return (rows.select("vec_id", whitened("x").alias("w")).select("vec_id", "w.deviation", F.posexplode("w.whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of each row (vec_id, embedding).

    Returns vec_id, component from 1, n (distinct vectors fitted), deviation
    (squared distance from the mean, times n squared, in steps), whitened,
    explained (the component's share of all variance) and identity_error.

    Vectors that are NULL or empty, or have an entry that is NULL, not
    finite or beyond ``LARGEST`` steps, have no rows; neither have
    components without variance.  Repeated ids stay, row by row."""
    checkpoint_root(vectors.sparkSession)
    steps = F.col("embedding").cast("array<double>")
    usable = (f"size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c)"
              f" AND abs(CAST(c AS double)) < {LARGEST / SCALE}D)")
    rows = (vectors.where(usable).select("vec_id", F.transform(steps, lambda c: F.floor(c * SCALE).cast("long")).alias("x")))
    fit = rows.select("x").distinct().checkpoint()
    lengths = [r[0] for r in fit.select(F.size("x")).distinct().orderBy(F.size("x")).collect()]
    if not lengths:
        return rows.select("vec_id", F.expr("""inline(CAST(array() AS array<struct<component: int, n: long, deviation: long,
            whitened: double, explained: double, identity_error: double>>))"""))
    return reduce(DataFrame.unionAll, (_whiten_length(rows.where(F.size("x") == d), fit.where(F.size("x") == d), components)
                                       for d in lengths))


def whitened_embeddings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(table(spark, landing_dir, "embeddings"))
