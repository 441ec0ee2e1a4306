"""Text classifiers that predict a plot's genre and whether an article is about a film."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit

from reelyard.enrichment.dump import IS_ARTICLE, NAMESAKE_KINDS
from reelyard.functions.lists import extract_member_ids
from reelyard.functions.text import words
from reelyard.learning.examples import collect_classes, choose_num_features, split
from reelyard.plans.movies import movies_with_plots
from reelyard.schemas import GENRES
from reelyard.scratch import materialize


def suggest_genres(records: DataFrame) -> DataFrame:
    """For each movie with an overview, return its first listed genre and the genre predicted from the overview."""
    movies = movies_with_plots(records).where("plot IS NOT NULL")
    first_genre = get(extract_member_ids(GENRES), 0)
    labelled = movies.select(
        "movie_id", "year", first_genre.alias("genres_id"), words("plot").alias("terms")
    )
    examples = materialize(labelled.withColumn("split", split("genres_id IS NOT NULL")))
    genres = collect_classes(examples.where("split = 'train'"), "genres_id")
    predicted_genre = get(lit(genres).cast("array<int>"), col("prediction").cast("int"))
    return _classify_naive_bayes(examples, "genres_id", genres).select(
        "movie_id", "split", "genres_id", predicted_genre.alias("predicted_genres_id")
    )


def score_film_articles(entries: DataFrame) -> DataFrame:
    """Compute a ``film_score`` from 0 to 1 for each article in the dump, using only its abstract.

    Training labels come from disambiguation suffixes in article names, such as ``(1994 film)`` or ``(novel)``.
    """
    has_non_film_suffix = " OR ".join(
        f"endswith(name, '({kind})')" for kind in NAMESAKE_KINDS
    )
    articles = entries.where(IS_ARTICLE).select(
        "name",
        expr(
            f"CASE WHEN endswith(name, 'film)') THEN true WHEN {has_non_film_suffix} THEN false END AS is_film"
        ),
        words("abstract").alias("words"),
    )
    # Bigrams distinguish "a novel by" from "based on a novel".
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(articles)
    examples = materialize(
        with_bigrams.selectExpr(
            "name", "is_film", "concat(words, pairs) AS terms"
        ).withColumn(
            "split", split("is_film IS NOT NULL", held_out="length(name) % 4 = 0")
        )
    )
    classes = collect_classes(examples.where("split = 'train'"), "is_film")
    score = (
        vector_to_array("probability")[1]
        if len(classes) == 2
        else lit(float(classes[0]) if classes else 0.5)
    )
    return _classify_naive_bayes(examples, "is_film", classes).select(
        "name", "split", "is_film", score.alias("film_score")
    )


def _classify_naive_bayes(
    examples: DataFrame, label_col: str, classes: list
) -> DataFrame:
    """Fit naive Bayes on the training rows' ``terms`` and add ``prediction``, an index into ``classes``, to all rows.

    Also adds ``probability`` if there are at least two classes. Naive Bayes only needs counts, so it trains in one pass
    at any scale. Terms are hashed into a fixed number of buckets, so none are dropped. The vocabulary includes only
    non-empty buckets, because smoothing over empty ones would bias the model towards large classes.
    """
    if len(classes) < 2:
        return examples.withColumn("prediction", lit(0.0))
    num_buckets = choose_num_features(len(classes))
    # Append a dummy term to every document so the vocabulary is never empty.
    buckets_sql = f"transform(array_append(terms, ''), term -> string(pmod(xxhash64(term), {num_buckets})))"
    examples = examples.withColumn("buckets", expr(buckets_sql))
    label_index = array_position(lit(classes), col(label_col)) - 1.0
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", binary=True, vocabSize=num_buckets
    )
    stages = [vectorizer, NaiveBayes(smoothing=0.1)]
    return (
        Pipeline(stages=stages)
        .fit(examples.where("split = 'train'").withColumn("label", label_index))
        .transform(examples)
    )
