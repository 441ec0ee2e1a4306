"""Minimum covariance determinant estimates for many cohorts at once, in SQL functions.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit mean and covariance to the rows nearest the
last fit, until the determinant stops falling. A step is one pass: rows are summed per cohort and narrow
band of distance before the shuffle, and the nearest bands are then picked from those sums. A floor under
each variance keeps the matrix invertible where most rows agree exactly (Boudt et al., 2020).
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from reelyard.operators.joins import lookup_join
from reelyard.scratch import materialize, materialize_and_count

_BINS_PER_LOG_UNIT = 32
_MAX_ITERATIONS = 20
_LOG_DETERMINANT_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975
_COHORTS_PER_TASK = 20_000


def chi_squared_cdf(value: float, degrees: int) -> float:
    half, shape = value / 2, degrees / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_squared_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, degrees) < share
            else (low, middle)
        )
    return high


def squared_mahalanobis_sql(columns: list[str], model: str = "model") -> str:
    """SQL for the squared Mahalanobis distance of the columns from the ``model`` of :func:`robust_estimates`."""
    offsets = [
        f"({column} - {model}.centre[{index}])" for index, column in enumerate(columns)
    ]
    return " + ".join(
        f"{1 + (i < j)} * {model}.inverse[{i * len(columns) + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    )


def fit_robust_covariance(
    rows: DataFrame, floors: Mapping[str, float], support: float, min_rows: int
) -> DataFrame:
    """For each ``cohort`` of a stored table that has ``min_rows`` rows, a ``model`` of the bulk of them.

    ``floors`` names the columns, each with a standard deviation that is added to its own. The fit rests on the
    ``support`` share of the rows, starting from their medians, and is then redone with all rows close to it.
    A model has the ``centre``, the ``inverse`` covariance row by row, and the covariance's ``log_determinant``.
    """
    medians = ", ".join(f"percentile_approx({column}, 0.5, 1000)" for column in floors)
    inverse = ", ".join(
        f"{(a == b) / floors[a] ** 2}D" for a, b in product(floors, repeat=2)
    )
    start = f"struct(array({medians}) AS centre, array({inverse}) AS inverse, double('inf') AS log_determinant)"
    sized = rows.groupBy("cohort").agg(expr(f"{start} AS model"), expr("count(*) AS n"))
    models, unsettled = materialize_and_count(sized.where(f"n >= {min_rows}").drop("n"))
    tasks = unsettled // _COHORTS_PER_TASK + 1

    nearer = (
        Window.partitionBy("cohort")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    missing = (
        support * F.sum("n").over(Window.partitionBy("cohort"))
        - F.sum("n").over(nearer)
        + col("n")
    )
    # The band in which the support ends counts in part, which also settles ties.
    in_support = greatest(lit(0.0), least(lit(1.0), missing / col("n")))
    for _ in range(_MAX_ITERATIONS):
        if not unsettled:
            break
        bands = _aggregate_by_bin(rows, models, list(floors)).withColumn(
            "weight", in_support
        )
        falling = f"previous - model.log_determinant > {_LOG_DETERMINANT_TOLERANCE}"
        models, unsettled = materialize_and_count(
            _fit_from_bins(bands, floors, support).coalesce(tasks), falling
        )

    is_close = expr(
        f"band <= {_distance_bin_sql(f'{chi_squared_quantile(_REWEIGHTING_QUANTILE, len(floors))}D')}"
    )
    bands = _aggregate_by_bin(rows, models, list(floors)).withColumn(
        "weight", when(is_close, 1.0).otherwise(in_support)
    )
    return materialize(
        _fit_from_bins(bands, floors, _REWEIGHTING_QUANTILE)
        .select("cohort", "model")
        .coalesce(tasks)
    )


def _distance_bin_sql(distance: str) -> str:
    return f"floor({_BINS_PER_LOG_UNIT} * ln({distance} + 0.001D))"


def _aggregate_by_bin(
    rows: DataFrame, models: DataFrame, columns: list[str]
) -> DataFrame:
    """Per cohort and band of distance: the count, the sums, and the sums of products."""
    placed = lookup_join(rows, models.select("cohort", "model"), ["cohort"], "inner")
    return placed.groupBy(
        "cohort", expr(f"{_distance_bin_sql(squared_mahalanobis_sql(columns))} AS band")
    ).agg(
        expr("count(*) AS n"),
        expr("max(model.log_determinant) AS previous"),
        *(expr(f"sum({column}) AS {column}") for column in columns),
        *(
            expr(f"sum({a} * {b}) AS {a}_by_{b}")
            for a, b in combinations_with_replacement(sorted(columns), 2)
        ),
    )


def _fit_from_bins(
    bands: DataFrame, floors: Mapping[str, float], share: float
) -> DataFrame:
    """The model of the weighted bands, widened to make up for resting on the inner ``share`` of the rows."""
    size = len(floors)
    widening = share / chi_squared_cdf(chi_squared_quantile(share, size), size + 2)

    def mean(column: str) -> str:
        return f"(sum(weight * {column}) / sum(weight * n))"

    covariance = ", ".join(
        f"{widening}D * ({mean('_by_'.join(sorted([a, b])))} - {mean(a)} * {mean(b)}) + {(a == b) * floors[a] ** 2}D"
        for a, b in product(floors, repeat=2)
    )
    moments = bands.groupBy("cohort").agg(
        expr("max(previous) AS previous"),
        expr(f"array({', '.join(map(mean, floors))}) AS centre"),
        expr(f"array({covariance}) AS covariance"),
    )
    inverted = moments.withColumn("swept", expr(_invert_matrix_sql("covariance", size)))
    return inverted.selectExpr(
        "cohort",
        "previous",
        "struct(centre, swept.inverse, swept.log_determinant) AS model",
    )


def _invert_matrix_sql(matrix: str, size: int) -> str:
    """SQL for Gauss-Jordan elimination of a flat positive definite matrix, whose pivots give the determinant."""
    pivot = f"state.inverse[k * {size + 1}]"
    row = f"int(at div {size})"
    column = f"at % {size}"
    return f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('inverse', {matrix}, 'log_determinant', 0D),
            (state, k) -> named_struct(
                'inverse', transform(state.inverse, (value, at) -> CASE
                    WHEN {row} = k THEN if({column} = k, 1, value) / {pivot}
                    WHEN {column} = k THEN -value / {pivot}
                    ELSE value - state.inverse[{row} * {size} + k] * state.inverse[k * {size} + {column}] / {pivot}
                END),
                'log_determinant', state.log_determinant + ln({pivot})
            )
        )"""
