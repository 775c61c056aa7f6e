"""Least squares on three variables, from sums that one aggregation gathers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Below this determinant of the variables' correlations one of them follows from the others.
COLLINEAR = 1e-10


def fit_three(df: DataFrame, by: str, y: str, x: Sequence[str]) -> DataFrame:
    """Per group ``by``: n, mean_<column> of all four columns, and slope_<x> of the least-squares plane.

    Slopes are NULL where the plane is not unique: below four rows, or with a variable that is
    constant or follows from the others.  Units don't matter, since the equations are solved
    for standardized variables.  All four columns must be non-NULL.
    """
    columns = [y, *x]
    sums = [F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(columns)]]
    sums += [F.covar_pop(columns[i], columns[j]).alias(f"_c{i}{j}") for i in range(4) for j in range(i + 1, 4)]
    found = df.groupBy(by).agg(*sums)

    def r(i: int, j: int) -> Column:
        return F.try_divide(F.col(f"_c{min(i, j)}{max(i, j)}"), F.sqrt(F.col(f"_v{i}") * F.col(f"_v{j}")))

    a, b, c = r(1, 2), r(1, 3), r(2, 3)
    determinant = 1 + 2 * a * b * c - a * a - b * b - c * c
    varied = F.lit(True)
    for i, column in enumerate(columns[1:], 1):
        varied &= F.col(f"_v{i}") > 1e-18 * F.col(f"mean_{column}") * F.col(f"mean_{column}")
    unique = (F.col("n") >= 4) & varied & (determinant > COLLINEAR)
    # Correlations with y; a constant y has none and a flat plane.
    p, q, s = (F.when(F.col("_v0") > 0, r(0, i)).otherwise(0.0) for i in (1, 2, 3))
    standard = (
        p * (1 - c * c) + q * (b * c - a) + s * (a * c - b),
        p * (b * c - a) + q * (1 - b * b) + s * (a * b - c),
        p * (a * c - b) + q * (a * b - c) + s * (1 - a * a),
    )
    slopes = [F.when(unique, v / determinant * F.sqrt(F.col("_v0") / F.col(f"_v{i}"))).alias(f"slope_{x[i - 1]}") for i, v in enumerate(standard, 1)]
    return found.select(by, "n", *[f"mean_{c}" for c in columns], *slopes)


def plane(y: str, x: Sequence[str]) -> Column:
    """Value of the fitted plane at the columns ``x``, on rows joined with ``fit_three``."""
    return F.col(f"mean_{y}") + sum((F.col(f"slope_{c}") * (F.col(c) - F.col(f"mean_{c}")) for c in x), F.lit(0.0))
