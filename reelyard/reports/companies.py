"""Reports on production companies. Each takes deduplicated movies with a ``company_ids`` column.

A co-production is attributed in full to each of its companies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.functions.money import total
from reelyard.operators.frames import with_pushdown_barrier
from reelyard.operators.graph import (
    connected_components,
    page_rank,
    with_component_size,
)
from reelyard.operators.joins import lookup_join
from reelyard.operators.ordering import OrderedRows
from reelyard.operators.pairs import explode_pairs
from reelyard.schemas import COMPANIES
from reelyard.scratch import materialize

INFLUENCE_ITERATIONS = 20


def summarize_portfolios(movies: DataFrame, members: DataFrame) -> DataFrame:
    """Summarize each company's movies, active years, financials and main genre, with its name from ``members``."""
    company_movies = movies.selectExpr(
        "explode(company_ids) AS company_id", "genre_ids", "year", "budget", "revenue"
    )
    # A movie counts towards each of its genres, but only its first genre row feeds the totals to avoid double counting.
    by_genre = company_movies.selectExpr(
        "*", "posexplode_outer(genre_ids) AS (position, genre)"
    )
    first_genre_filter = "FILTER (WHERE coalesce(position, 0) = 0)"
    genre_totals = by_genre.groupBy("company_id", "genre").agg(
        expr("count(genre) AS genre_movies"),
        expr(f"count(*) {first_genre_filter} AS movies"),
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr(f"sum(budget) {first_genre_filter} AS budget"),
        expr(f"sum(revenue) {first_genre_filter} AS revenue"),
        expr(
            f"count_if(revenue > 0 AND revenue < budget) {first_genre_filter} AS loss_makers"
        ),
    )
    totals = genre_totals.groupBy("company_id").agg(
        expr("sum(movies) AS movies"),
        expr("min(first_year) AS first_year"),
        expr("max(last_year) AS last_year"),
        total("budget").alias("total_budget"),
        total("revenue").alias("total_revenue"),
        expr("sum(loss_makers) AS loss_makers"),
        expr("min_by(genre, struct(-genre_movies, genre)) AS main_genres_id"),
    )
    companies = members.where(f"list_name = '{COMPANIES}'").groupBy(
        expr("member_id AS company_id")
    )
    names = companies.agg(expr("min(member_name) AS company_name"))
    return totals.join(names, "company_id", "left").select(
        "company_id", "company_name", *totals.columns[1:]
    )


def compute_yearly_shares(movies: DataFrame) -> DataFrame:
    """Compute each company's revenue, revenue share, rank and prior-year revenue by release year."""
    # Append a null company id to every movie so that the same aggregation also yields the yearly total.
    company_movies = movies.where("year IS NOT NULL AND revenue > 0").selectExpr(
        "year", "explode(array_append(company_ids, int(NULL))) AS company_id", "revenue"
    )
    totals = materialize(
        company_movies.groupBy("year", "company_id").agg(
            total("revenue").alias("revenue")
        )
    )
    company_totals = totals.where("company_id IS NOT NULL")
    year_totals = totals.where("company_id IS NULL").selectExpr(
        "year", "revenue AS year_revenue"
    )

    tie_counts = company_totals.groupBy("year", "revenue").agg(expr("count(*) AS tied"))
    ranks = (
        OrderedRows.of(tie_counts, ["revenue"], ["year"])
        .with_total_after("ahead", "tied")
        .to_frame()
    )
    prior_year = company_totals.selectExpr(
        "try_add(year, 1) AS year", "company_id", "revenue AS previous_revenue"
    )
    shares = lookup_join(company_totals, year_totals, ["year"], "inner")
    ranked = lookup_join(
        shares, ranks, ["year", "revenue"], "inner", keys_from=company_totals
    )
    return ranked.join(prior_year, ["year", "company_id"], "left").selectExpr(
        "year",
        "company_id",
        "revenue",
        "double(revenue) / double(year_revenue) AS revenue_share",
        "ahead + 1 AS revenue_rank",
        "previous_revenue",
    )


def summarize_collaborations(movies: DataFrame) -> DataFrame:
    """Return each pair of co-producing companies with the count, year range and revenue of their shared movies."""
    company_sets = movies.groupBy("company_ids").agg(
        expr("count(*) AS movies"),
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr("sum(revenue) AS revenue"),
    )
    pairs = explode_pairs(company_sets, "company_ids").withColumnsRenamed(
        {"low": "company_id_a", "high": "company_id_b"}
    )
    return pairs.groupBy("company_id_a", "company_id_b").agg(
        expr("sum(movies) AS shared_movies"),
        expr("min(first_year) AS first_year"),
        expr("max(last_year) AS last_year"),
        total("revenue").alias("total_revenue"),
    )


def find_networks(movies: DataFrame) -> DataFrame:
    """Return each company with the lowest id and the size of its connected component in the co-production graph.

    Linking a movie's companies to its first company yields the same components as linking all pairs.
    """
    company_sets = with_pushdown_barrier(movies.select("company_ids"))
    edges = company_sets.selectExpr(
        "get(company_ids, 0) AS a", "explode(company_ids) AS b"
    )
    return with_component_size(connected_components(edges)).selectExpr(
        "int(node) AS company_id",
        "int(component) AS network_id",
        "size AS network_size",
    )


def compute_influence(
    movies: DataFrame, iterations: int = INFLUENCE_ITERATIONS
) -> DataFrame:
    """Compute each company's partner count and PageRank in the co-production graph, weighted by shared movies."""
    company_sets = movies.groupBy(expr("company_ids AS members")).agg(
        expr("count(*) AS weight")
    )
    return page_rank(company_sets, iterations).withColumnRenamed("node", "company_id")
