"""Linear models fitted in closed form.

Coefficients are solved from sufficient statistics: a small matrix of sums and cross-products per group, computed
in one aggregation. This takes a single pass and never shuffles all of a group's rows to one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import constant
from voxtally.sources.shipping import ship_package

# Variation below this fraction of the raw second moments is treated as floating-point error.
RANK_TOLERANCE = 1e-12
# Regularization that keeps the covariance matrix invertible when a feature has zero within-class variance.
RIDGE = 1e-6


def _moment_sums(vector_col: str, size: int) -> Column:
    """Build an aggregate for the upper triangle of the summed outer products of ``(1, *vector)`` with itself."""
    terms = ["1D", *(f"{vector_col}[{index}]" for index in range(size))]
    products = (
        f"sum({terms[row]} * {terms[column]})"
        for row, column in zip(*np.triu_indices(size + 1))
    )
    return F.expr(f"array({', '.join(products)})").alias("moments")


def _centered_moments(
    moments: Sequence[float], size: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the row count, means and scatter matrix from raw moment sums."""
    matrix = np.zeros((size + 1, size + 1))
    matrix[np.triu_indices(size + 1)] = moments
    matrix += np.triu(matrix, 1).T
    count, totals = matrix[0, 0], matrix[0, 1:]
    return count, totals / count, matrix[1:, 1:] - np.outer(totals, totals) / count


def _solve_least_squares(
    moments: Sequence[float], size: int
) -> tuple[list[float] | None, float | None]:
    count, means, scatter = _centered_moments(moments, size)
    tolerance = RANK_TOLERANCE * (np.trace(scatter) + count * means @ means)
    if np.linalg.eigvalsh(scatter[1:, 1:])[0] <= tolerance:
        return None, None
    slopes = np.linalg.solve(scatter[1:, 1:], scatter[1:, 0])
    r_squared = (
        slopes @ scatter[1:, 0] / scatter[0, 0] if scatter[0, 0] > tolerance else None
    )
    return [means[0] - slopes @ means[1:], *slopes], r_squared


def regress_by_group(
    df: DataFrame, key: str, vector_col: str, terms: Sequence[str], min_rows: int
) -> DataFrame:
    """Fit ordinary least squares per ``key``. ``vector_col`` is an array of the outcome followed by the ``terms``.

    Returns ``term`` (including ``intercept``), ``coefficient``, ``row_count`` and ``r_squared``, which is
    null for a constant outcome. Groups that have fewer than ``min_rows`` rows or are rank-deficient are dropped.
    """
    ship_package(df.sparkSession)
    size = len(terms) + 1

    @F.pandas_udf("coefficients array<double>, r_squared double")
    def solve(moments: pd.Series) -> pd.DataFrame:
        fits = [_solve_least_squares(group_moments, size) for group_moments in moments]
        return pd.DataFrame(fits, columns=["coefficients", "r_squared"], dtype=object)

    group_stats = df.groupBy(key).agg(
        F.count("*").alias("row_count"), _moment_sums(vector_col, size)
    )
    fitted = group_stats.where(F.col("row_count") >= min_rows).withColumn(
        "fit", solve("moments")
    )
    exploded = fitted.select(
        "*", F.posexplode("fit.coefficients").alias("position", "coefficient")
    )
    term = F.get(constant(["intercept", *terms], "array<string>"), "position")
    return exploded.select(
        key, term.alias("term"), "coefficient", "row_count", "fit.r_squared"
    )


@dataclass(frozen=True)
class LinearDiscriminant:
    """Linear discriminant classifier. Each class's coefficients are a bias followed by one weight per feature."""

    classes: list[str]
    coefficients: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, features_col: str, size: int, fallback: str
    ) -> "LinearDiscriminant":
        """Fit a small number of classes with a pooled covariance. With no rows, always predict ``fallback``."""
        groups = sorted(
            df.groupBy(label_col).agg(_moment_sums(features_col, size)).collect()
        )
        if not groups:
            return cls([fallback], [[0.0] * (size + 1)])
        counts, means, scatters = map(
            np.array, zip(*(_centered_moments(moments, size) for _, moments in groups))
        )
        covariance = scatters.sum(axis=0) / counts.sum() + RIDGE * np.eye(size)
        weights = np.linalg.solve(covariance, means.T).T
        biases = np.log(counts) - (weights * means).sum(axis=1) / 2
        return cls(
            [label for label, _ in groups], np.column_stack([biases, weights]).tolist()
        )

    def predict(self, features_col: str) -> Column:
        """Return the highest-scoring class for a feature array, which must not contain nulls."""
        scores = [
            F.expr(
                " + ".join(
                    [
                        f"{bias!r}D",
                        *(
                            f"{w!r}D * {features_col}[{i}]"
                            for i, w in enumerate(weights)
                        ),
                    ]
                )
            )
            for bias, *weights in self.coefficients
        ]
        scored_classes = F.arrays_zip(
            F.array(*scores).alias("score"), F.lit(self.classes).alias("name")
        )
        return F.array_max(scored_classes)["name"]
