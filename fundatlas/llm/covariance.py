"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has
the smallest determinant. It is found with concentration steps (Rousseeuw and Van Driessen, 1999), which select
the points nearest to the current estimate and refit on them. Each step takes one scan. Points are aggregated
into narrow distance bins before the shuffle, so a group of any size is reduced to a few hundred rows.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, floor, least, lit, log1p, struct

from fundatlas.operators.skew import lookup
from fundatlas.workspace import materialize

# Convergence threshold: stop once no group's log-determinant decreases by more than this.
TOLERANCE = 0.05
# The final estimate uses the points within this chi-squared quantile of the raw MCD estimate.
REWEIGHTING_QUANTILE = 0.975
# A prior of a few pseudo-observations, with a spread measured in resolutions, widens small groups' estimates.
PRIOR_POINTS = 4
PRIOR_SPREAD = 4.0

_BINS_PER_LOG_UNIT = 16
_NORMAL_IQR = 1.349


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(half_value + 10 * math.sqrt(half_value)) + 30)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _consistency_factor(fraction: float, n_dims: int) -> float:
    """Return the factor that corrects the covariance bias of the innermost ``fraction`` of a normal sample."""
    return fraction / chi_squared_cdf(
        chi_squared_quantile(fraction, n_dims), n_dims + 2
    )


def _upper_triangle(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre``, given the ``precision`` matrix."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in _upper_triangle(n_dims)
    )
    return expr(f"greatest({' + '.join(terms)}, if(centre IS NULL, NULL, 0D))")


def _moment_terms(n_dims: int) -> dict[str, str]:
    """Return the per-point SQL terms whose sums are the sufficient statistics for the mean and covariance."""
    first_moments = {f"sum_{i}": f"vector[{i}]" for i in range(n_dims)}
    second_moments = {
        f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in _upper_triangle(n_dims)
    }
    return {"n": "1D", **first_moments, **second_moments}


def _sum_moments(n_dims: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}") for name, term in _moment_terms(n_dims).items()
    ]


def _mean_and_covariance(n_dims: int, factor: float = 1.0) -> tuple[str, str]:
    means = [f"sum_{i} / n" for i in range(n_dims)]
    covariances = (
        f"{factor}D * (sum_{min(i, j)}_{max(i, j)} / n - {means[i]} * {means[j]})"
        for i, j in product(range(n_dims), repeat=2)
    )
    return f"array({', '.join(means)})", f"array({', '.join(covariances)})"


def _invert_covariance(estimates: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Regularize ``covariance`` and replace it with its inverse, ``precision``, and its ``log_determinant``."""
    n_dims = len(resolutions)
    variance_floors = (
        f"array({', '.join(f'{resolution**2}D' for resolution in resolutions)})"
    )
    prior_weight = f"{PRIOR_POINTS} / (n + {PRIOR_POINTS})"
    row = f"int(cell / {n_dims})"
    col = f"cell % {n_dims}"
    pivot = f"swept.cells[k * {n_dims + 1}]"
    pivot_row_value = f"swept.cells[k * {n_dims} + {col}]"
    pivot_col_value = f"swept.cells[{row} * {n_dims} + k]"
    regularized = f"""
        transform(covariance, (value, cell) ->
            (1 - {prior_weight}) * value + if({row} = {col}, {variance_floors}[{col}] * (1 + {PRIOR_SPREAD**2}D * {prior_weight}), 0))"""
    gauss_jordan = f"""
        aggregate(sequence(0, {n_dims - 1}), named_struct('cells', {regularized}, 'log', 0D), (swept, k) ->
            named_struct(
                'cells', transform(swept.cells, (value, cell) -> CASE
                    WHEN {row} = k AND {col} = k THEN 1 / value
                    WHEN {row} = k THEN value / {pivot}
                    WHEN {col} = k THEN -value / {pivot}
                    ELSE value - {pivot_col_value} * {pivot_row_value} / {pivot} END),
                'log', swept.log + ln({pivot})))"""
    return estimates.withColumn("inverse", expr(gauss_jordan)).selectExpr(
        "* EXCEPT (covariance, inverse)",
        "inverse.cells AS precision",
        "inverse.log AS log_determinant",
    )


def _estimate_from_moments(
    moments: DataFrame, resolutions: Sequence[float], fraction: float
) -> DataFrame:
    """Estimate the mean and precision matrix from the moments of the innermost ``fraction`` of each group."""
    n_dims = len(resolutions)
    centre, covariance = _mean_and_covariance(
        n_dims, _consistency_factor(fraction, n_dims)
    )
    passthrough_cols = [
        f"`{name}`" for name in moments.columns if not name.startswith("sum_")
    ]
    estimates = moments.selectExpr(
        *passthrough_cols, f"{centre} AS centre", f"{covariance} AS covariance"
    )
    return materialize(_invert_covariance(estimates, resolutions), "covariances")


def _initial_estimates(points: DataFrame, resolutions: Sequence[float]) -> DataFrame:
    """Compute two initial estimates per group: sample mean and covariance, and per-dimension median and IQR."""
    n_dims = len(resolutions)
    quartiles = [
        expr(f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 1000) AS q_{i}")
        for i in range(n_dims)
    ]
    medians = ", ".join(f"q_{i}[1]" for i in range(n_dims))
    variances = [
        f"pow((q_{i}[2] - q_{i}[0]) / {_NORMAL_IQR}D, 2)" for i in range(n_dims)
    ]
    diagonal_covariance = ", ".join(
        variances[i] if i == j else "0D" for i, j in product(range(n_dims), repeat=2)
    )
    mean, covariance = _mean_and_covariance(n_dims)
    stack_expr = f"stack(2, 'mean', {mean}, {covariance}, 'median', array({medians}), array({diagonal_covariance}))"
    group_stats = points.groupBy("group").agg(*_sum_moments(n_dims), *quartiles)
    estimates = group_stats.selectExpr(
        "`group`", "n", f"{stack_expr} AS (start, centre, covariance)"
    )
    return materialize(_invert_covariance(estimates, resolutions), "covariances")


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    resolutions: Sequence[float],
    support: float,
) -> DataFrame:
    """Refit on the nearest ``support`` fraction of each group. The bin at the cutoff gets a fractional weight."""
    n_dims = len(resolutions)
    distance_bin = floor(
        _BINS_PER_LOG_UNIT * log1p(squared_mahalanobis_distance(n_dims))
    ).alias("ring")
    binned_moments = (
        lookup(
            points, estimates.drop("n", "previous"), "group", "inner", nulls_match=False
        )
        .groupBy(
            "group", "start", F.col("log_determinant").alias("previous"), distance_bin
        )
        .agg(*_sum_moments(n_dims))
    )
    window = Window.partitionBy("group", "start")
    remaining_support = (
        ceil(support * F.sum("n").over(window))
        - F.sum("n").over(window.orderBy("ring"))
        + F.col("n")
    )
    moments = (
        binned_moments.withColumn(
            "weight", least(remaining_support / F.col("n"), lit(1.0))
        )
        .filter("weight > 0")
        .groupBy("group", "start", "previous")
        .agg(
            *(expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(n_dims))
        )
    )
    return _estimate_from_moments(moments, resolutions, support)


def fit_robust_covariance(
    points: DataFrame,
    resolutions: Sequence[float],
    *,
    support: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate the robust ``centre`` and flattened ``precision`` matrix of ``vector`` for each ``group``.

    ``points`` should be materialized. ``support`` is the assumed fraction of inliers in a group.
    ``resolutions`` gives a negligible standard deviation for each dimension. Its square is added to the diagonal
    so that the covariance stays invertible with ties, constant dimensions and single-point groups. Concentration
    steps run from two initial estimates per group until convergence or ``max_steps``; the estimate with the
    smaller determinant is then reweighted.
    """
    if not 0.5 <= support < 1 or min(resolutions) <= 0:
        raise ValueError(
            "The support must be at least 0.5 and below 1, and every resolution must be positive"
        )
    n_dims = len(resolutions)
    fields = ["group", "log_determinant", "centre", "precision"]
    unconverged = _initial_estimates(points, resolutions)
    candidates = None
    for _ in range(max_steps):
        estimates = _run_concentration_step(points, unconverged, resolutions, support)
        candidates = (
            estimates.select(*fields)
            if candidates is None
            else candidates.union(estimates.select(*fields))
        )
        unconverged = estimates.filter(
            F.col("previous") - F.col("log_determinant") > TOLERANCE
        )
        if unconverged.isEmpty():
            break

    best = (
        candidates.groupBy("group")
        .agg(F.min(struct(*fields[1:])).alias("best"))
        .select("group", "best.*")
    )
    inliers = lookup(
        points, materialize(best, "covariances"), "group", "inner", nulls_match=False
    ).filter(
        squared_mahalanobis_distance(n_dims)
        <= chi_squared_quantile(REWEIGHTING_QUANTILE, n_dims)
    )
    return _estimate_from_moments(
        inliers.groupBy("group").agg(*_sum_moments(n_dims)),
        resolutions,
        REWEIGHTING_QUANTILE,
    )
