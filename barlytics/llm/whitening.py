"""Whitens embeddings: turns them onto their main directions and gives each the same spread.

Entries are put on a grid of whole numbers first. Sums over all vectors are then exact, whatever the order
in which tasks end, and a repeated task changes nothing. Two passes over the vectors give the sums and the
centred covariance; only these, which grow with the dimension and not with the data, reach the driver.

The leading eigenvalues of the covariance are found by slicing its spectrum. Subtracting a shift from the
diagonal and factoring the result as LDL' shows how many eigenvalues lie above the shift: as many as D has
positive entries. As this is done often, the matrix is first reduced to three diagonals. Halving steps with
this count isolate an eigenvalue, Rayleigh quotient iteration finds it to full precision in a few steps,
and the counts at both ends of its interval prove which eigenvalue it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of the grid per unit, and the number added to each entry.
GRID_STEPS = 1024
GRID_OFFSET = 100_000
#: Larger entries have no exact place on the grid. Their vectors are left out, like those that are not finite.
LARGEST_ENTRY = 2.0**40
#: Share of the largest eigenvalue up to which differences are rounding errors, and below which an iteration's error
#: falls so fast that a step without progress ends it.
ROUNDING = 1e-14
CLOSE = 1e-9


@dataclass(frozen=True)
class Spectrum:
    """Leading eigenvalues and unit eigenvectors (rows) of the covariance of ``n`` vectors with the given sums."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float


def three_diagonals(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared side diagonal of a matrix with the same eigenvalues and zeros elsewhere.

    Each step reflects the rest of the first column onto its first entry (Householder).
    """
    diagonal, squares, rest = [], [0.0], matrix
    while len(rest) > 1:
        diagonal.append(float(rest[0, 0]))
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:]
        size = np.linalg.norm(mirror)
        squares.append(float(size) ** 2)
        if size:
            mirror[0] += np.copysign(size, mirror[0])
            mirror /= np.linalg.norm(mirror)
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            change = np.outer(2 * mirror, turned)
            rest = rest - change - change.T
    return [*diagonal, float(rest[0, 0])], squares


def eigenvalues_above(diagonals: tuple[list[float], list[float]], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive entries of D in the LDL' factors of the shifted matrix."""
    pivot, above = 1.0, 0
    for entry, square in zip(*diagonals):
        pivot = entry - shift - square / pivot or -1e-300
        above += pivot > 0
    return above


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` with its eigenvector, at right angles to those found before."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    best, value = np.inf, shift
    for step in range(50):
        for other in [*found, *found]:
            vector -= (other @ vector) * other
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, so that the nearest eigenvalue wins
            value = vector @ matrix @ vector
            error = np.linalg.norm(matrix @ vector - value * vector)
            if best <= CLOSE * scale and error >= best / 2:
                break
            best, kept = error, (float(value), vector)
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + ROUNDING * scale) * np.eye(len(matrix)), vector)
    return kept


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer than ``count``.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    slack = ROUNDING * scale * len(matrix)
    values, found = [], []
    diagonals = three_diagonals(matrix)
    positive = eigenvalues_above(diagonals, slack)
    while len(found) < min(count, positive):
        low, high, at_low, at_high = slack, 2 * scale, positive, 0
        while True:
            margin = slack if high - low <= slack else 0.0  # for equal eigenvalues, which nothing isolates
            if at_low - at_high == 1 or margin:
                value, vector = rayleigh_iteration(matrix, (low + high) / 2, found, scale)
                if low - margin <= value <= high + margin:
                    break
                if margin:
                    raise ArithmeticError("no eigenvector for an eigenvalue that the counts prove")
            middle = (low + high) / 2
            above = eigenvalues_above(diagonals, middle)
            low, high, at_low, at_high = (middle, high, above, at_high) if above > len(found) else (low, middle, at_low, above)
        values.append(value)
        found.append(vector)
    return np.array(values), np.array(found).reshape(len(found), len(matrix))


def on_grid(vector: Column) -> Column:
    """The vector as doubles, or NULL if it is missing or has entries that are missing, not finite or too large."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_ENTRY))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: x.cast("double")))


def grid_values(column: pa.Array) -> np.ndarray:
    """One row of whole numbers per vector; all vectors have the same length."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(GRID_STEPS * entries).astype(np.int64) + GRID_OFFSET


def summed(parts: DataFrame) -> DataFrame:
    """Adds up the arrays ``sums`` of rows with equal ``key``; each task passes on one row per key."""
    kind = parts.schema["sums"].dataType.elementType

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, sums in zip(batch["key"], batch["sums"]):
                total[key] = total[key] + sums if key in total else np.array(sums)
        if total:
            yield pd.DataFrame({"key": list(total), "sums": list(total.values())})

    return parts.repartition("key").mapInPandas(add, f"key int, sums array<{kind.simpleString()}>")


def covariance(vectors: DataFrame, centre: np.ndarray, integral: bool) -> tuple[np.ndarray, int]:
    """Covariance of the arrays ``vector`` with divisor n, and n.

    Products are taken of differences from ``centre``. What the centre lacks to the mean is made up for at the end.
    """
    size = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            column = batch.column(0)
            rows = grid_values(column) if integral else column.flatten().to_numpy().reshape(-1, size)
            rows = np.hstack([rows - centre, np.ones((len(rows), 1))])
            total += rows.T @ rows
        rows = [pa.array(range(size + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(rows, ["key", "sums"])

    parts = vectors.select("vector").mapInArrow(products, "key int, sums array<double>")
    total = np.array([row.sums for row in sorted(summed(parts).collect())]).reshape(-1, size + 1)
    if not len(total) or not total[-1, -1]:
        return np.zeros((size, size)), 0
    n = total[-1, -1]
    off = total[-1, :-1] / n
    return total[:-1, :-1] / n - np.outer(off, off), int(n)


def fit(vectors: DataFrame, components: int) -> Spectrum | None:
    """The spectrum of the grid values of all arrays ``vector``; None without vectors.

    Vectors must agree in length. If some don't, the most frequent length counts, and of equally frequent ones the largest.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                values = grid_values(column.filter(pa.array(lengths == length)))
                own = np.append(len(values), values.sum(axis=0))
                total[length] = total.get(length, 0) + own
        rows = [pa.array(list(total), pa.int32()), pa.array([list(v) for v in total.values()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["key", "sums"])

    parts = summed(vectors.select("vector").mapInArrow(sums, "key int, sums array<bigint>"))
    best = parts.orderBy(F.desc(F.get("sums", F.lit(0))), F.desc("key")).first()
    if best is None:
        return None
    n, total = best.sums[0], np.array(best.sums[1:], np.int64)
    own = vectors.where(F.size("vector") == len(total))
    matrix, _ = covariance(own, np.rint(total / n).astype(np.int64), integral=True)
    values, found = leading_eigenpairs(matrix, components)
    return Spectrum(n, total, values, found, float(np.trace(matrix)))


def whiten(docs: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> tuple[DataFrame, Spectrum | None]:
    """(``id``, ``deviation``, ``whitened``) per usable vector, and the spectrum that the result rests on.

    ``whitened`` holds the vector's distance from the mean along each leading component, in standard deviations. Over all
    vectors, these have variance one and no correlation. ``deviation`` is the squared distance from the mean in grid
    steps, times the squared number of vectors: a whole number, NULL beyond the range of a long.
    Vectors that are missing, empty, of another length than most, or have entries that are missing, not finite or too
    large have no row. With fewer directions than ``components``, as many as there are are returned. Repeated rows and ids stay.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), on_grid(F.col(f"`{vector_col}`")).alias("vector")).where("vector is not null")
    spectrum = fit(rows, components)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation long, whitened array<double>"
    if spectrum is None:
        return docs.sparkSession.createDataFrame([], schema), None
    n, sums = spectrum.n, spectrum.sums
    turn = spectrum.vectors.T / np.sqrt(spectrum.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = grid_values(batch.column(1))
            exact = n * values - sums
            fits = (exact.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((exact * exact).sum(axis=1), pa.int64(), mask=~fits)
            whitened = pa.array(list((exact / n) @ turn), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, whitened], ["id", "deviation", "whitened"])

    return rows.where(F.size("vector") == len(sums)).mapInArrow(project, schema), spectrum


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the arrays ``whitened`` and the identity matrix."""
    found, n = covariance(whitened.select(F.col("whitened").alias("vector")), np.zeros(components), integral=False)
    return float(np.abs(found - np.eye(components)).max(initial=0)) if n else 0.0
