"""Sanity checks on the release years, budgets and revenues of loaded movies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.functions.cells import decade
from reelyard.operators.joins import lookup_join
from reelyard.operators.quantiles import lower_median
from reelyard.scratch import materialize

OUTLIER_FACTOR = 100


def summarize_years(movies: DataFrame) -> DataFrame:
    """Return movie count, counts and medians of positive amounts, and mean rating per release year, including null."""
    measures = materialize(movies.select("year", "budget", "revenue", "rating"))
    totals = measures.groupBy("year").agg(
        expr("count(*) AS movies"),
        expr("count_if(budget > 0) AS with_budget"),
        expr("count_if(revenue > 0) AS with_revenue"),
        expr("try_divide(double(sum(rating)), count(rating)) AS mean_rating"),
    )
    amounts = measures.unpivot(
        "year", ["budget", "revenue"], "measure", "amount"
    ).where("amount > 0")
    medians = (
        lower_median(amounts, ["year", "measure"], "amount")
        .groupBy(expr("year AS median_year"))
        .agg(
            expr("max(median) FILTER (WHERE measure = 'budget') AS median_budget"),
            expr("max(median) FILTER (WHERE measure = 'revenue') AS median_revenue"),
        )
    )
    return totals.join(medians, expr("year <=> median_year"), "left").select(
        "year",
        "movies",
        "with_budget",
        "with_revenue",
        "median_budget",
        "median_revenue",
        "mean_rating",
    )


def find_ratio_outliers(movies: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return movies whose ratio is more than ``factor`` times above or below the median for their decade."""
    eligible_movies = movies.where(
        "year IS NOT NULL AND budget_revenue_ratio IS NOT NULL AND budget > 0 AND revenue > 0"
    )
    ratios = materialize(
        eligible_movies.select(
            "movie_id", "title", decade("year").alias("decade"), "budget_revenue_ratio"
        )
    )
    medians = lower_median(ratios, ["decade"], "budget_revenue_ratio")
    return (
        lookup_join(ratios, medians, ["decade"], "inner")
        .selectExpr(
            *ratios.columns,
            "median AS median_ratio",
            f"""CASE WHEN budget_revenue_ratio > median * {factor} THEN 'high'
                 WHEN budget_revenue_ratio * {factor} < median THEN 'low' END AS side""",
        )
        .where("side IS NOT NULL")
    )
