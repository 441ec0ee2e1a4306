"""Cluster production companies by genre distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.learning.examples import collect_classes
from reelyard.scratch import materialize

NUM_SEGMENTS = 8
MIN_MOVIES = 5


def segment_companies(
    movies: DataFrame, num_segments: int = NUM_SEGMENTS, min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Assign a k-means ``segment`` to each company with at least ``min_movies`` movies that have a genre.

    A company's feature vector holds the fraction of those movies in each genre.
    """
    # Append a null genre to each movie with genres so the same aggregation also yields the company's movie count.
    company_genres = movies.selectExpr(
        "explode(company_ids) AS company_id", "genre_ids"
    ).selectExpr(
        "company_id",
        "explode(if(size(genre_ids) > 0, array_append(genre_ids, int(NULL)), genre_ids)) AS genre",
    )
    genre_counts = (
        company_genres.groupBy("company_id", "genre")
        .count()
        .groupBy("company_id")
        .agg(
            expr("max(count) AS movies"),
            expr(
                "map_from_entries(collect_list(struct(genre, count)) FILTER (WHERE genre IS NOT NULL)) AS by_genre"
            ),
        )
    )
    companies = materialize(genre_counts.where(f"movies >= {min_movies}"))
    genres = collect_classes(
        companies.selectExpr("explode(map_keys(by_genre)) AS genre"), "genre"
    )
    if not genres:
        return companies.selectExpr("company_id", "movies", "0 AS segment")

    profile_sql = f"transform(array({', '.join(map(str, genres))}), genre -> coalesce(by_genre[genre], 0) / movies)"
    profiles = companies.withColumn("profile", array_to_vector(expr(profile_sql)))
    model = KMeans(
        featuresCol="profile", predictionCol="segment", k=num_segments, seed=1, tol=0.01
    ).fit(profiles)
    return model.transform(profiles).select("company_id", "movies", "segment")
