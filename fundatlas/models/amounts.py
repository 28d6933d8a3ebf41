"""Estimate expected yearly amounts and detect outliers.

The model works on a log10 scale, where a unit error is a constant offset. An amount's magnitude is
modeled as the mean for its level and year, plus a sector effect and a mechanism effect.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log10,
    rint,
    signum,
    sqrt,
    var_pop,
    when,
)

from fundatlas.operators.skew import lookup, with_group_aggregates
from fundatlas.vocabulary import LEVELS
from fundatlas.workspace import materialize

# Minimum score, in standard deviations, at which a cell is flagged as an outlier.
OUTLIER_THRESHOLD = 4.5

# Units differ by factors of 1,000; a log10 deviation within this tolerance of such a step is a unit error.
_UNIT_STEP, _UNIT_SLACK = 3, 1.0

# A sector effect estimated from this many cells is shrunk by half.
_SECTOR_PRIOR_CELLS = 20

# Variance floor, so that small deviations in near-constant data do not get extreme scores.
_MIN_VARIANCE = 0.01

# A cell's contribution to its mechanism effect is clipped at this many overall standard deviations.
_MAX_INFLUENCE = 2.5


def _with_magnitude(cells: DataFrame) -> DataFrame:
    level = when(col("granularity").isin(*LEVELS), col("granularity")).otherwise(
        "other"
    )
    return cells.withColumns({"_level": level, "_magnitude": log10(F.abs("amount"))})


def _with_residual(cells: DataFrame, baselines: DataFrame) -> DataFrame:
    joined_df = lookup(
        _with_magnitude(cells), baselines, ["_level", "fiscal_year", "sector"]
    )
    return joined_df.withColumn("_residual", col("_magnitude") - col("_baseline"))


def _fit_baselines(cells: DataFrame) -> DataFrame:
    """Estimate the baseline magnitude for each observed combination of level, year and sector."""
    groups = _with_magnitude(cells).groupBy("_level", "fiscal_year", "sector")
    sums = materialize(
        groups.agg(count("*").alias("n"), F.sum("_magnitude").alias("total")),
        "magnitudes",
    )
    means = sums.groupBy("_level", "fiscal_year").agg(
        expr("sum(total) / sum(n) AS usual")
    )
    sector_window = Window.partitionBy("sector")
    effect = expr("sum(total - n * usual)").over(sector_window) / (
        F.sum("n").over(sector_window) + _SECTOR_PRIOR_CELLS
    )
    baselines = sums.join(means, ["_level", "fiscal_year"]).select(
        "_level", "fiscal_year", "sector", (col("usual") + effect).alias("_baseline")
    )
    return materialize(baselines, "baselines")


@dataclass(frozen=True)
class AmountModel:
    """Baseline magnitudes and the residual variance ``within`` and ``between`` mechanisms."""

    baselines: DataFrame
    within: float
    between: float

    @classmethod
    def fit(cls, cells: DataFrame) -> Self:
        """Fit on long-format rows with ``im``, ``sector``, ``granularity``, ``fiscal_year`` and ``amount``."""
        baselines = _fit_baselines(cells)
        mechanism_stats = (
            _with_residual(cells.filter("im IS NOT NULL"), baselines)
            .groupBy("im")
            .agg(
                count("*").alias("n"),
                avg("_residual").alias("effect"),
                var_pop("_residual").alias("spread"),
            )
        )
        within_expr = "coalesce(try_divide(sum(n * spread), sum(n - 1)), 0)"
        between_expr = f"coalesce(var_pop(effect) - {within_expr} * avg(1 / n), 0)"
        variances = mechanism_stats.selectExpr(within_expr, between_expr).first()
        return cls(
            baselines,
            *(max(round(variance, 6), _MIN_VARIANCE) for variance in variances),
        )

    def score(self, cells: DataFrame) -> DataFrame:
        """Append ``expected_amount``, a ``score`` in standard deviations and a ``finding`` for outliers.

        The mechanism effect is a leave-one-out estimate, so an outlier cannot mask itself, and it is
        shrunk less as the number of cells grows. ``finding`` is ``wrong_unit`` or ``unusual``. Cells whose
        combination of level, year and sector was not seen in training get a null score.
        """
        residual = col("_residual")
        limit = _MAX_INFLUENCE * (self.within + self.between) ** 0.5
        clipped_residual = when(
            col("im").isNotNull(), signum(residual) * least(F.abs(residual), lit(limit))
        )
        clipped_df = (
            _with_residual(cells, self.baselines)
            .withColumn("_sway", clipped_residual)
            .drop("_level", "_magnitude")
        )
        pooled_df = with_group_aggregates(
            clipped_df, ["im"], _pooled=F.sum("_sway"), _cells=count("_sway")
        )

        effective_n = greatest(col("_cells") - 1, lit(0)) + self.within / self.between
        effect = coalesce(col("_pooled") - col("_sway"), lit(0)) / effective_n
        deviation = F.abs(residual - effect)
        z_score = deviation / sqrt(self.within * (1 + 1 / effective_n))
        unit_steps = rint(deviation / _UNIT_STEP)
        finding = when(
            (unit_steps > 0)
            & (F.abs(deviation - unit_steps * _UNIT_STEP) < _UNIT_SLACK),
            "wrong_unit",
        )
        output_cols = {
            "expected_amount": signum("amount")
            * F.pow(10.0, col("_baseline") + effect),
            "score": z_score,
            "finding": when(z_score >= OUTLIER_THRESHOLD, finding.otherwise("unusual")),
        }
        return pooled_df.withColumns(output_cols).drop(
            "_baseline", "_residual", "_sway", "_pooled", "_cells"
        )
