"""Grouped ordinary least squares in a single pass, without collecting any group's rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, sqrt, when

# Features are treated as collinear if the determinant of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12
# An unexplained variance fraction below this is floating-point noise around a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-14


def _determinant(matrix: list[list[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for i, entry in enumerate(matrix[0]):
        minor = [row[:i] + row[i + 1 :] for row in matrix[1:]]
        terms.append(f"{'-' if i % 2 else '+'} {entry} * {_determinant(minor)}")
    return f"({' '.join(terms)})"


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Regress ``target`` on a small set of ``features`` per group. Inputs must be non-null.

    Returns the keys, ``readings``, ``intercept``, a coefficient named after each feature, ``rmse``
    and ``extra_aggs``. The fit is null if there is no unique solution. Rows are aggregated to means
    and covariances, and each group's normal equations are solved with Cramer's rule.
    """
    n_features = len(features)
    variables = [column.cast("double") for column in [*features.values(), col(target)]]
    pairs = combinations_with_replacement(range(n_features + 1), 2)
    all_features_vary = " AND ".join(
        f"min(v{i}) < max(v{i})" for i in range(n_features)
    )
    moments = {
        **{f"mean{i}": f"avg(v{i})" for i in range(n_features + 1)},
        **{f"cov{i}_{j}": f"covar_pop(v{i}, v{j})" for i, j in pairs},
        "all_vary": all_features_vary,
    }
    group_stats = (
        df.withColumns({f"v{i}": column for i, column in enumerate(variables)})
        .groupBy(*keys)
        .agg(
            count("*").alias("readings"),
            *(expr(f"{moment} AS {name}") for name, moment in moments.items()),
            *extra_aggs,
        )
    )

    def build_covariance_matrix(target_index: int | None = None) -> list[list[str]]:
        column_indices = [
            n_features if j == target_index else j for j in range(n_features)
        ]
        return [
            [f"cov{min(i, j)}_{max(i, j)}" for j in column_indices]
            for i in range(n_features)
        ]

    determinant = _determinant(build_covariance_matrix())
    scale = " * ".join(f"cov{i}_{i}" for i in range(n_features))
    divisor = f"if(all_vary AND {determinant} > {_COLLINEARITY_TOLERANCE} * {scale}, {determinant}, NULL)"
    coefficients = {
        name: expr(f"{_determinant(build_covariance_matrix(i))} / {divisor}")
        for i, name in enumerate(features)
    }
    target_var = col(f"cov{n_features}_{n_features}")
    mse = target_var - sum(
        col(c) * col(f"cov{i}_{n_features}") for i, c in enumerate(features)
    )
    mean_contribution = sum(
        col(name) * col(f"mean{i}") for i, name in enumerate(features)
    )
    rmse = when(mse <= _PERFECT_FIT_TOLERANCE * target_var, 0.0).otherwise(sqrt(mse))
    return (
        group_stats.withColumns(coefficients)
        .withColumn("intercept", col(f"mean{n_features}") - mean_contribution)
        .withColumn("rmse", rmse)
        .drop(*moments)
    )
