"""Detection of duplicate movies entered under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.functions.lists import distinct_member_ids
from reelyard.functions.text import normalize_alphanumeric
from reelyard.operators.graph import connected_components, with_component_size
from reelyard.operators.joins import lookup_join
from reelyard.schemas import COMPANIES
from reelyard.scratch import materialize

_BLOCKING_KEY = ["folded_title", "company_id", "first_of_two_years"]


def find_duplicate_clusters(movies: DataFrame) -> DataFrame:
    """Cluster movie ids transitively by equal normalized title, a shared company and years at most 1 apart.

    Blocking avoids pairwise comparison: movies that share a title, a company and a two-year window
    are linked to the lowest id in their block. The windows overlap, so the clusters are the same.
    """
    match_features = movies.where("year IS NOT NULL").select(
        "movie_id",
        "year",
        normalize_alphanumeric("title").alias("folded_title"),
        distinct_member_ids(COMPANIES).alias("company_ids"),
    )
    candidates = (
        materialize(match_features)
        .where("folded_title <> ''")
        .selectExpr("* EXCEPT (company_ids)", "explode(company_ids) AS company_id")
        .selectExpr(
            "* EXCEPT (year)", "explode(array(year - 1, year)) AS first_of_two_years"
        )
    )
    blocks = candidates.groupBy(*_BLOCKING_KEY).agg(
        expr("min(movie_id) AS a"), expr("max(movie_id) AS highest")
    )
    matches = lookup_join(
        candidates, materialize(blocks.where("a < highest")), _BLOCKING_KEY, "inner"
    )
    edges = matches.selectExpr("a", "movie_id AS b").where("a <> b")
    return with_component_size(connected_components(edges)).selectExpr(
        "node AS movie_id", "component AS cluster_id", "size AS cluster_size"
    )
