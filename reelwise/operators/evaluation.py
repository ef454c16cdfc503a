"""Model evaluation on held-out ratings.

Errors are computed on predictions rounded to half stars, as displayed to users. Every held-out row counts once.
Cold-start rows, whose user or movie has no factor vector, are counted separately and excluded from the error metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    length,
    lit,
    percentile_approx,
    rpad,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelwise import defaults
from reelwise.functions.ratings import half_star, squared_error
from reelwise.operators import recommend, statistics
from reelwise.operators.joins import join_with_duplicates, lookup_join, lookup_joins
from reelwise.operators.model import FactorModel
from reelwise.operators.split import USER_MOVIE_KEY
from reelwise.sources import tables
from reelwise.sources.workspace import materialize

PERCENTILES = (25, 50, 75, 90, 99)
COLD_START_STATUSES = ("scorable", "cold_user", "cold_movie", "cold_both")

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def score(model: FactorModel, ratings: DataFrame, keep_cold: bool = False) -> DataFrame:
    """Add ``prediction``, ``half_star`` and its ``squared_error``, dropping cold-start rows unless ``keep_cold``."""
    return (
        model.predict(ratings, keep_cold)
        .withColumn("half_star", half_star(col("prediction")))
        .withColumn("squared_error", squared_error(col("rating"), col("half_star")))
    )


def error_totals(scored: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``score`` output by ``keys`` into additive totals: n, n_cold and squared_errors."""
    return scored.groupBy(*keys).agg(
        count("squared_error").alias("n"),
        count_if(col("squared_error").isNull()).alias("n_cold"),
        F.sum("squared_error").alias("squared_errors"),
    )


def merge_error_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``error_totals`` output into coarser groups."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "n_cold", "squared_errors"))
    )


def with_error_metrics(totals: DataFrame) -> DataFrame:
    """Replace the ``squared_errors`` total with ``mse`` and ``rmse``, which are null for groups with no scored rows."""
    mse = try_divide("squared_errors", "n")
    return totals.withColumns({"mse": mse, "rmse": sqrt(mse)}).drop("squared_errors")


def compute_error_metrics(model: FactorModel, test: DataFrame) -> DataFrame:
    """Compute one row of (n, n_cold, mse, rmse) in a single pass over the test set."""
    return with_error_metrics(error_totals(score(model, test, keep_cold=True)))


def score_with_user_metrics(model: FactorModel, test: DataFrame) -> DataFrame:
    """Return each scored row with its ``predicted_rating`` and the per-user n, mse and rmse."""
    scored = materialize(score(model, test), "scored")
    user_metrics = with_error_metrics(error_totals(scored, "user_id")).drop("n_cold")
    predictions = scored.select(
        *USER_MOVIE_KEY, "rating", col("half_star").alias("predicted_rating")
    )
    return lookup_join(predictions, user_metrics, "user_id")


def prediction_table(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return (user_id, movie_id, predicted_rating) for each input row, excluding cold-start rows."""
    return model.predict(pairs.select(*USER_MOVIE_KEY)).select(
        *USER_MOVIE_KEY, half_star(col("prediction")).alias("predicted_rating")
    )


def join_predictions(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join actual ratings to predictions. A user-movie pair that occurs k times on both sides yields k * k rows."""
    return join_with_duplicates(
        test.select(*USER_MOVIE_KEY, "rating"),
        predictions.select(*USER_MOVIE_KEY, "predicted_rating"),
        USER_MOVIE_KEY,
    )


def errors_by_genre(
    model: FactorModel, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute error metrics per genre. A row counts once in each of its movie's genres."""
    movie_totals = error_totals(score(model, test), "movie_id").join(
        statistics.movie_genres(movies), "movie_id"
    )
    return with_error_metrics(merge_error_totals(movie_totals, "genre")).drop("n_cold")


def errors_by_support(
    model: FactorModel, test: DataFrame, ratings: DataFrame, base: int = 5
) -> DataFrame:
    """Compute error metrics by movie rating count, in buckets whose lower bounds are powers of ``base``."""
    # Counting digits is exact, whereas a floating-point logarithm would put 125 just below 5 ** 3.
    n_digits = length(conv(col("n_ratings").cast("string"), 10, base))
    support_bucket = conv(rpad(lit("1"), n_digits, lit("0")), base, 10).cast("bigint")
    movie_totals = error_totals(score(model, test), "movie_id").join(
        statistics.rating_counts(ratings), "movie_id"
    )
    bucket_totals = movie_totals.groupBy(support_bucket.alias("min_support")).agg(
        F.sum("n").alias("n"),
        count("*").alias("n_movies"),
        F.sum("squared_errors").alias("squared_errors"),
    )
    return with_error_metrics(bucket_totals)


def confusion_matrix(model: FactorModel, test: DataFrame) -> DataFrame:
    """Count rows per (rating, predicted_rating), with each count's ``share`` of the rows for that actual rating."""
    scored = score(model, test).withColumnRenamed("half_star", "predicted_rating")
    counts = scored.groupBy("rating", "predicted_rating").agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("rating"))
    )


def error_quantiles(
    model: FactorModel, test: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate quantiles of the unrounded absolute error, using a mergeable sketch to avoid a sort."""
    abs_error = F.abs(col("rating") - col("prediction"))
    quantiles = percentile_approx(
        abs_error, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summary = model.predict(test).agg(
        count("*").alias("n"), quantiles.alias("quantiles")
    )
    quantile_structs = [
        struct(
            lit(percentile).alias("percent"),
            "n",
            get("quantiles", i).alias("abs_error"),
        )
        for i, percentile in enumerate(percentiles)
    ]
    return summary.select(inline(array(*quantile_structs)))


def with_movie_mean(df: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
    """Add the baseline prediction ``movie_mean``, given ``compute_rating_totals`` output for the training set."""
    means = totals.select(
        "movie_id", (col("stars") / col("n_ratings")).alias("movie_mean")
    )
    return lookup_join(df, means, "movie_id", how)


def half_star_mse(prediction: Column) -> Column:
    """Return an aggregate expression for the mean squared error of predictions rounded to half stars."""
    return avg(squared_error(col("rating"), half_star(prediction)))


def compare_with_baselines(
    model: FactorModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute errors for the model and for the per-movie and global training means, on rows all three can score."""
    totals = materialize(statistics.compute_rating_totals(train), "training-totals")
    overall_mean = totals.agg(F.sum("stars") / F.sum("n_ratings")).scalar()
    predictions = model.predict(with_movie_mean(test, totals))
    predictions = predictions.withColumns(
        {"model": col("prediction"), "overall_mean": overall_mean}
    )
    predictors = ["model", "movie_mean", "overall_mean"]
    summary = predictions.agg(
        count("*").alias("n"),
        *(half_star_mse(col(name)).alias(name) for name in predictors),
    )
    predictor_metrics = summary.unpivot("n", predictors, "predictor", "mse")
    return predictor_metrics.select("predictor", "n", "mse", sqrt("mse").alias("rmse"))


def compare_models(
    stored: FactorModel, candidate: FactorModel, test: DataFrame
) -> DataFrame:
    """Count the held-out rows each model can score, and compute each model's RMSE on the rows both can score."""
    stored_predictions = stored.predict(test, keep_cold=True).withColumnRenamed(
        "prediction", "stored"
    )
    predictions = candidate.predict(stored_predictions, keep_cold=True)
    is_scored_by_both = col("stored").isNotNull() & col("prediction").isNotNull()
    return predictions.agg(
        count("*").alias("n_holdout"),
        count("stored").alias("n_stored"),
        count("prediction").alias("n_candidate"),
        count_if(is_scored_by_both).alias("n_compared"),
        sqrt(half_star_mse(when(is_scored_by_both, col("stored")))).alias(
            "stored_rmse"
        ),
        sqrt(half_star_mse(when(is_scored_by_both, col("prediction")))).alias(
            "candidate_rmse"
        ),
    )


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows, users and movies by cold-start status: whether the user and movie occur in the training set."""
    train_ids = train.groupingSets([["user_id"], ["movie_id"]], *USER_MOVIE_KEY).agg(
        lit(True).alias("trained")
    )
    train_ids = materialize(train_ids, "trained-ids")
    lookups = {
        key: train_ids.select(key, col("trained").alias(f"{key}_trained")).dropna()
        for key in USER_MOVIE_KEY
    }
    flagged = lookup_joins(test.select(*USER_MOVIE_KEY), lookups, "left")
    cold_user, cold_movie = (
        col(f"{key}_trained").isNull().cast("int") for key in USER_MOVIE_KEY
    )
    counts = flagged.groupBy((cold_user + 2 * cold_movie).alias("code")).agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    statuses = tables.create_local_df(
        test.sparkSession, enumerate(COLD_START_STATUSES), "code int, status string"
    )
    return statuses.join(counts, "code", "left").drop("code").fillna(0)


def ranking_metrics(
    model: FactorModel,
    eligible_movies: DataFrame,
    train: DataFrame,
    test: DataFrame,
    k: int = defaults.TOP_K,
    like_threshold: float = defaults.LIKE_THRESHOLD,
) -> DataFrame:
    """Compute precision@k and recall@k for each user who has a factor vector and liked a held-out movie.

    Recommendations are drawn from the eligible movies, excluding those the user rated in the training set.
    """
    liked = materialize(
        test.filter(col("rating") >= like_threshold).select(*USER_MOVIE_KEY).distinct(),
        "liked",
    )
    user_factors = recommend.filter_user_factors(model.users, liked)
    recommendations = recommend.lists(
        user_factors, recommend.index_movies(eligible_movies, model.rank), train, k
    )
    return (
        liked.join(recommendations, list(USER_MOVIE_KEY), "left")
        .groupBy("user_id")
        .agg(count("*").alias("n_liked"), count("place").alias("n_hits"))
        .join(model.users, "user_id", "left_semi")
        .withColumns(
            {
                f"precision_at_{k}": col("n_hits") / k,
                f"recall_at_{k}": col("n_hits") / col("n_liked"),
            }
        )
    )
