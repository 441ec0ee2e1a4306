"""Reports by genre. Each takes deduplicated movies with a ``genre_ids`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelyard.functions.cells import decade
from reelyard.functions.money import total
from reelyard.operators.joins import lookup_join
from reelyard.operators.pairs import explode_pairs
from reelyard.operators.ranking import top_k_per_group
from reelyard.plans.movies import ratio_sort_order
from reelyard.schemas import MOVIE_VALUE_COLUMNS, RATIO_TYPE
from reelyard.scratch import materialize

TOP_PER_GENRE = 100
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact up to this many values; above that, its rank error is well under 0.1%.
_SKETCH_SIZE = 16_384


def totals_by_genre_and_decade(movies: DataFrame) -> DataFrame:
    """Aggregate movie count, budget, revenue and mean rating by genre and decade, by genre, by decade and overall.

    A rollup over exploded genres would double count movies in the decade and overall totals. Instead,
    movies are pre-aggregated by genre set and decade, and each partial aggregate is expanded to its groups.
    """
    partial_totals = movies.groupBy("genre_ids", decade("year").alias("decade")).agg(
        expr("count(*) AS movies"),
        expr("sum(budget) AS budget"),
        expr("sum(revenue) AS revenue"),
        expr("sum(rating) AS rating"),
        expr("count(rating) AS ratings"),
    )
    by_genre = partial_totals.selectExpr(
        "*", "posexplode_outer(genre_ids) AS (position, genre)"
    )
    grouping_sets = by_genre.selectExpr(
        "* EXCEPT (decade)",
        """stack(4, 'genre_decade', genre, decade, 'genre', genre, NULL, 'decade', NULL, decade, 'all', NULL, NULL)
           AS (grouped_by, genres_id, decade)""",
    ).where("grouped_by IN ('genre_decade', 'genre') OR coalesce(position, 0) = 0")
    return grouping_sets.groupBy("grouped_by", "genres_id", "decade").agg(
        expr("sum(movies) AS movies"),
        total("budget").alias("total_budget"),
        total("revenue").alias("total_revenue"),
        expr("try_divide(double(sum(rating)), sum(ratings)) AS mean_rating"),
    )


def top_per_genre(movies: DataFrame, k: int = TOP_PER_GENRE) -> DataFrame:
    """Return the top ``k`` movies by ratio in each genre, with their rank in ``place``."""
    genre_movies = movies.selectExpr(
        "explode(genre_ids) AS genres_id", *MOVIE_VALUE_COLUMNS
    )
    ranked = top_k_per_group(
        genre_movies, ["genres_id"], ratio_sort_order(*MOVIE_VALUE_COLUMNS), k
    )
    return ranked.select(
        "genres_id", "place", "movie_id", "title", "year", "budget_revenue_ratio"
    )


def compute_pair_affinity(movies: DataFrame) -> DataFrame:
    """Return co-occurring genre pairs with their ``lift``, the ratio of observed to expected co-occurrence."""
    genre_sets = materialize(
        movies.groupBy("genre_ids").agg(expr("count(*) AS movies"))
    ).where("size(genre_ids) > 0")
    genre_counts = (
        genre_sets.selectExpr("explode(genre_ids) AS genre", "movies")
        .groupBy("genre")
        .agg(F.sum("movies"))
    )
    pair_counts = (
        explode_pairs(genre_sets, "genre_ids")
        .groupBy("low", "high")
        .agg(expr("sum(movies) AS shared_movies"))
    )
    joined = lookup_join(
        pair_counts, genre_counts.toDF("low", "movies_a"), ["low"], "inner"
    )
    joined = lookup_join(
        joined,
        genre_counts.toDF("high", "movies_b"),
        ["high"],
        "inner",
        keys_from=pair_counts,
    )
    return joined.withColumn(
        "all_movies", genre_sets.selectExpr("sum(movies)").scalar()
    ).selectExpr(
        "low AS genres_id_a",
        "high AS genres_id_b",
        "shared_movies",
        "movies_a",
        "movies_b",
        "double(shared_movies) * all_movies / (double(movies_a) * movies_b) AS lift",
    )


def estimate_ratio_quantiles(movies: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of the ratio in each genre.

    The sketch stores ratios as integers scaled by 10,000, so every estimate is exactly one of the input ratios.
    """
    ratios = movies.where("budget_revenue_ratio IS NOT NULL").selectExpr(
        "explode(genre_ids) AS genres_id",
        "bigint(budget_revenue_ratio * 10000) AS units",
    )
    sketches = ratios.groupBy("genres_id").agg(
        expr("count(*) AS movies"),
        expr(f"kll_sketch_agg_bigint(units, {_SKETCH_SIZE}) AS sketch"),
    )
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(sketch, {quantile}D) * 0.0001 AS {RATIO_TYPE}) AS {name}"
        for name, quantile in QUANTILES.items()
    )
    return sketches.selectExpr("genres_id", "movies", *quantile_exprs)
