"""Regression model that estimates revenue from a movie's other attributes."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode

from reelyard.functions.cells import number
from reelyard.learning.examples import split
from reelyard.operators.joins import lookup_join
from reelyard.plans.movies import get_latest_records, with_member_ids
from reelyard.scratch import materialize, materialize_and_count

# Natural-log returns further than this from the median are treated as unit errors and clipped.
_PLAUSIBLE_LOG_RANGE = 3
_NUM_TAG_FEATURES = 512

# Target encoding smoothing: shrink each company towards the global mean as if it had this many extra average movies.
_PRIOR_WEIGHT = 10

_IS_RATED = "rating > 0 AND rating <= 10"
_NUMERIC_FEATURES = {
    "log_budget": "ln(budget)",
    "known_rating": f"if({_IS_RATED}, rating, 0)",
    "unrated": f"if({_IS_RATED}, 0, 1)",
    "log_votes": "ln(1 + greatest(votes, 0))",
    "votes_unknown": "votes IS NULL",
    "log_minutes": "ln(1 + greatest(minutes, 0))",
    "minutes_unknown": "(minutes > 0) IS NOT TRUE",
}
_TAGS_EXPR = "array_append(transform(genre_ids, genre -> 'genre ' || genre), concat_ws(' ', 'language', original_language))"


def estimate_revenue(records: DataFrame) -> DataFrame:
    """Return ``predicted_revenue`` for each movie with a budget. Predictions are null if there is no training data.

    Fits a ridge regression of log(revenue / budget) on budget, rating, votes, runtime, hashed genres and
    language, and target-encoded production companies. The normal equation solver needs only one pass.
    """
    count_cols = (
        number("vote_count", "decimal(18,0)").alias("votes"),
        number("runtime", "decimal(18,0)").alias("minutes"),
    )
    movies = with_member_ids(
        get_latest_records(records, "original_language", *count_cols).where(
            "budget > 0"
        )
    )
    output_cols = ("movie_id", "split", "budget", "revenue")
    features = movies.withColumn("split", split("revenue > 0")).selectExpr(
        *output_cols,
        "company_ids",
        f"{_TAGS_EXPR} AS tags",
        *(f"double({expr}) AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
    )
    examples, train_count = materialize_and_count(features, "split = 'train'")
    if not train_count:
        return examples.selectExpr(*output_cols, "double(NULL) AS predicted_revenue")

    log_return = "ln(revenue) - ln(budget)"
    median = (
        examples.where("split = 'train'")
        .selectExpr(f"percentile_approx({log_return}, 0.5)")
        .first()[0]
    )

    def clip(value: str) -> str:
        return f"least(greatest({value}, {median - _PLAUSIBLE_LOG_RANGE!r}D), {median + _PLAUSIBLE_LOG_RANGE!r}D)"

    labelled = examples.withColumn(
        "label", F.expr(f"if(split = 'train', {clip(log_return)}, NULL)")
    )
    inputs = materialize(
        labelled.join(_target_encode_companies(labelled), "movie_id", "left").fillna(
            0, "track_record"
        )
    )
    stages = [
        HashingTF(inputCol="tags", outputCol="has_tag", numFeatures=_NUM_TAG_FEATURES),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "track_record", "has_tag"],
            outputCol="features",
        ),
        LinearRegression(solver="normal", regParam=0.02),
    ]
    model = Pipeline(stages=stages).fit(inputs.where("split = 'train'"))
    return model.transform(inputs).selectExpr(
        *output_cols, f"budget * exp({clip('prediction')}) AS predicted_revenue"
    )


def _target_encode_companies(movies: DataFrame) -> DataFrame:
    """Compute ``track_record``, the smoothed target encoding of the mean-centered ``label``, averaged over a movie's companies.

    The encoding is leave-one-out: a movie's own label is excluded so the feature is consistent in training and inference.
    """
    centered_label = (col("label") - movies.select(avg("label")).scalar()).alias(
        "excess"
    )
    movie_companies = movies.select(
        "movie_id", centered_label, explode("company_ids").alias("company_id")
    )
    company_totals = movie_companies.groupBy("company_id").agg(
        F.expr("sum(excess) AS total"), F.expr("count(excess) AS labelled")
    )
    leave_one_out_mean = f"(total - coalesce(excess, 0)) / (labelled - int(excess IS NOT NULL) + {_PRIOR_WEIGHT})"
    joined = lookup_join(movie_companies, company_totals, ["company_id"], "inner")
    return joined.groupBy("movie_id").agg(
        F.expr(f"avg(coalesce({leave_one_out_mean}, 0)) AS track_record")
    )
