"""Whitens vectors along the leading axes of their covariance, which spectrum slicing finds one by one.

The signs of the pivots of V - s I tell how many eigenvalues of V lie above s. Halving
the shifts' range until it holds one eigenvalue, or one cluster that double precision can't
part, isolates the k-th largest; Rayleigh quotients and inverse iteration then
sharpen it, and the counts on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitab.llm.tables import stored

#: Vectors go in as whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Least share of the growing pivot, which bounds the growth of the rest (Bunch and Parlett).
PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift: the positive ones of D in L D L^T of the shifted matrix."""
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        single = int(diagonal.argmax())
        outside = np.abs(rest - np.diag(np.diag(rest)))
        row, column = np.unravel_index(int(outside.argmax()), outside.shape)
        if max(diagonal[single], outside[row, column]) == 0:
            break
        if diagonal[single] >= PIVOT * outside[row, column]:
            pivots = [single]
            found += rest[single, single] > 0
        else:  # a block of two with a negative determinant: one eigenvalue of each sign
            pivots = [row, column]
            found += 1
        others = np.setdiff1d(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
        rest = (rest + rest.T) / 2
    return int(found)


def refine(matrix: np.ndarray, x: np.ndarray, value: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a value, kept at right angles to the vectors found before."""
    for step in range(20):
        try:
            x = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the value is an eigenvalue to the last digit
            value += error / 8
            continue
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x /= np.linalg.norm(x)
        if step:
            value = float(x @ matrix @ x)
            if np.linalg.norm(matrix @ x - value * x) <= error:
                break
    return value, x


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest eigenvalues above rounding error and their unit vectors, as rows."""
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    error = 8 * size * np.finfo(float).eps * top
    most = min(most, count_above(matrix, error)) if top else 0
    values, vectors, random = [], np.zeros((0, size)), np.random.default_rng(1)
    for k in range(1, most + 1):
        # At least k eigenvalues lie above low, fewer above high.
        low, high = error, (values[-1] if values else top) + 2 * error
        width = top
        while True:
            while high - low > max(width, error):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(matrix, middle) >= k else (low, middle)
            value, x = refine(matrix, random.standard_normal(size), (low + high) / 2, vectors, error)
            if low - error <= value <= high + error and count_above(matrix, value - 2 * error) >= k > count_above(matrix, value + 2 * error):
                break
            if width < error:
                raise ArithmeticError(f"eigenvalue {k} can't be told from its neighbours")
            width = (high - low) / 8
        values.append(value)
        vectors = np.vstack([vectors, x])
    return np.array(values), vectors


def products(vectors: DataFrame, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum over all rows of the outer product of the centred vector ``x``, projected on the axes, with itself."""
    size = len(axes)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = (np.stack(batch["x"].to_numpy()) - centre) @ axes.T
                total += x.T @ x
        yield pd.DataFrame({"place": np.arange(size * size), "part": total.ravel()})

    total = np.zeros(size * size)
    for row in vectors.select("x").mapInPandas(partial, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).collect():
        total[row.place] = row.part
    return total.reshape(size, size)


def whole_numbers(vector: Column) -> Column:
    """The vector's entries as longs, or null if one is null, not finite or too large for a long."""
    entries = F.transform(vector, lambda c: (F.floor(SCALE * c.cast("double")).try_cast("long") + OFFSET))
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) > 1e15))
    return F.when(~bad & (F.size(vector) > 0), entries)


def whiten(rows: DataFrame, most: int = 16) -> DataFrame:
    """Whitened coordinates of each row of ``rows`` (vec_id, embedding), in up to ``most`` components.

    Gives vec_id, component (from 1, by falling variance), n, deviation, whitened, explained and
    identity_error. Sums, covariance and axes come from the n distinct vectors. ``deviation`` is
    the squared distance from their mean, times n squared, exact, or null where it exceeds a long.
    ``explained`` is the component's share of the variance; ``identity_error`` is the largest entry of the
    difference between the whitened vectors' covariance and the identity.

    Null or empty vectors, and those with entries that are null, not finite or beyond 1e15, are dropped,
    as are vectors shorter than the longest. Axes without variance aren't returned, so equal
    vectors give no rows. Repeated rows count once in the fit, and each gets its own result.
    """
    vectors = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    fit = stored(vectors.select("x").distinct(), "distinct-vectors")
    size = fit.agg(F.max(F.size("x"))).first()[0] or 0
    fit, vectors = fit.where(F.size("x") == size), vectors.where(F.size("x") == size)
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(size)]).first()
    centre = np.array(sums, dtype=float) / n if n else np.zeros(size)
    covariance = products(fit, centre, np.eye(size)) / max(n, 1)
    values, axes = leading_eigenvectors(covariance, most)
    axes = axes / np.sqrt(values)[:, None]
    found = len(values)
    error = float(np.abs(products(fit, centre, axes) / n - np.eye(found)).max()) if found else 0.0

    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x.to_numpy()) - centre) @ axes.T)) if len(x) else pd.Series([], dtype=object)

    away = F.zip_with("x", F.array(*[F.lit(s) for s in sums]), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n), x), s))
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values]).cast("array<double>")
    result = vectors.select("vec_id", squares.alias("deviation"), F.pandas_udf(project, "array<double>")("x").alias("whitened"))
    return result.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
