"""Plans for splitting the ratings and evaluating the data folder's saved model on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.jobs import models
from reelwise.operators import evaluation, recommend, split
from reelwise.operators.model import FactorModel
from reelwise.plans.sql_terms import (
    ELIGIBLE_CTE,
    ERROR_METRICS,
    GENRES_CTE,
    PROFILE_SPLIT_CTE,
    SCORED_HOLDOUT_CTE,
    SPLIT_CTE,
    SUPPORT_CTE,
    half_star,
    lists,
    scored,
)
from reelwise.sources import store, tables
from reelwise.sources.workspace import resolve_output_folder


def _load_model_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[FactorModel, DataFrame]:
    return models.read(spark, data_dir), split.held_out(
        tables.read(spark, data_dir, "ratings")
    )


def holdout_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings 80/20 and new users' profiles 50/50, and union them into one training and one test set."""
    return split.assign_splits_with_profiles(
        *tables.read_all(spark, data_dir, "ratings", "new_user_ratings")
    )


HOLDOUT_WITH_PROFILE_SQL = f"""
WITH {SPLIT_CTE}, {PROFILE_SPLIT_CTE}
SELECT source, user_id, movie_id, rating, CASE WHEN held_out THEN 'test' ELSE 'train' END AS split
FROM (SELECT 'ratings' AS source, * FROM split UNION ALL SELECT 'profile', * FROM profile_split)"""


def holdout_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cold-start counts: test rows that cannot be scored because their user or movie has no training rating."""
    return evaluation.cold_start_report(
        *split.train_test_split(tables.read(spark, data_dir, "ratings"))
    )


HOLDOUT_COLD_START_SQL = f"""
WITH {SPLIT_CTE},
test AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM split WHERE NOT held_out) AS cold_user,
           movie_id NOT IN (SELECT movie_id FROM split WHERE NOT held_out) AS cold_movie
    FROM split WHERE held_out),
statuses(status, cold_user, cold_movie) AS (
    VALUES ('scorable', false, false), ('cold_user', true, false),
           ('cold_movie', false, true), ('cold_both', true, true))
SELECT status, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM statuses LEFT JOIN test USING (cold_user, cold_movie) GROUP BY status"""


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating that the model can score, with its raw and half-star predictions and squared error."""
    ratings = tables.read(spark, data_dir, "ratings").drop("rated_at")
    return evaluation.score(models.read(spark, data_dir), ratings)


PREDICT_PAIRS_SQL = f"WITH {scored('FROM ratings')} SELECT *, (rating - half_star) ** 2 AS squared_error FROM scored"


def join_actual_predicted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the holdout predictions to a table, and join them to the actual ratings on user and movie."""
    model, test = _load_model_and_test_set(spark, data_dir)
    published_predictions = store.publish(
        evaluation.prediction_table(model, test),
        resolve_output_folder(spark, output, "predictions"),
    )
    return evaluation.join_predictions(test, published_predictions.read())


JOIN_ACTUAL_PREDICTED_SQL = f"""
WITH {SCORED_HOLDOUT_CTE}
SELECT user_id, movie_id, split.rating, half_star AS predicted_rating
FROM split JOIN scored USING (user_id, movie_id) WHERE held_out"""


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and RMSE of half-star predictions on the holdout ratings and profile rows."""
    _, test = split.train_test_split_with_profiles(
        *tables.read_all(spark, data_dir, "ratings", "new_user_ratings")
    )
    return evaluation.compute_error_metrics(models.read(spark, data_dir), test)


EVALUATE_HOLDOUT_SQL = f"""
WITH {SPLIT_CTE}, {PROFILE_SPLIT_CTE},
test AS (FROM split WHERE held_out UNION ALL FROM profile_split WHERE held_out), {scored("FROM test")}
SELECT count(*) AS n, (SELECT count(*) FROM test) - count(*) AS n_cold, {ERROR_METRICS} FROM scored"""


def evaluate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new users' holdout ratings with their predictions and per-user MSE and RMSE."""
    test = split.held_out(
        tables.read(spark, data_dir, "new_user_ratings"), defaults.PROFILE_SPLIT_WEIGHTS
    )
    return evaluation.score_with_user_metrics(models.read(spark, data_dir), test)


EVALUATE_PROFILE_SQL = f"""
WITH {PROFILE_SPLIT_CTE}, {scored("FROM profile_split WHERE held_out")}
SELECT user_id, movie_id, rating, half_star AS predicted_rating, n, mse, rmse
FROM scored JOIN (SELECT user_id, count(*) AS n, {ERROR_METRICS} FROM scored GROUP BY user_id) USING (user_id)"""


def compare_model_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's errors with the movie-mean and overall-mean baselines on the same holdout ratings."""
    train, test = split.train_test_split(tables.read(spark, data_dir, "ratings"))
    return evaluation.compare_with_baselines(models.read(spark, data_dir), train, test)


COMPARE_MODEL_WITH_BASELINE_SQL = f"""
WITH {SCORED_HOLDOUT_CTE},
compared AS (
    SELECT rating, [prediction, movie_mean, (SELECT avg(rating) FROM split WHERE NOT held_out)] AS guesses
    FROM scored JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM split WHERE NOT held_out GROUP BY ALL)
    USING (movie_id)),
predictors(predictor, i) AS (VALUES ('model', 1), ('movie_mean', 2), ('overall_mean', 3))
SELECT predictor, count(rating) AS n, {ERROR_METRICS}
FROM (SELECT predictor, rating, {half_star("guesses[i]")} AS half_star FROM predictors LEFT JOIN compared ON true)
GROUP BY predictor"""


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error per genre."""
    return evaluation.errors_by_genre(
        *_load_model_and_test_set(spark, data_dir),
        tables.read(spark, data_dir, "movies"),
    )


ERROR_BY_GENRE_SQL = f"""
WITH {SCORED_HOLDOUT_CTE}, {GENRES_CTE}
SELECT genre, count(*) AS n, {ERROR_METRICS} FROM scored JOIN genres USING (movie_id) GROUP BY genre"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error bucketed by movie rating count, to help validate the minimum support threshold."""
    return evaluation.errors_by_support(
        *_load_model_and_test_set(spark, data_dir),
        tables.read(spark, data_dir, "ratings"),
    )


ERROR_BY_SUPPORT_SQL = f"""
WITH {SCORED_HOLDOUT_CTE}, {SUPPORT_CTE}
SELECT CAST(list_max([5 ** e FOR e IN range(22) IF 5 ** e <= n_ratings]) AS BIGINT) AS min_support,
       count(*) AS n, count(DISTINCT movie_id) AS n_movies, {ERROR_METRICS}
FROM scored JOIN support USING (movie_id) GROUP BY min_support"""


def half_star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted half-star ratings on the test set."""
    return evaluation.confusion_matrix(*_load_model_and_test_set(spark, data_dir))


HALF_STAR_CONFUSION_SQL = f"""
WITH {SCORED_HOLDOUT_CTE}
SELECT rating, half_star AS predicted_rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM scored GROUP BY rating, half_star"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error on the test set."""
    return evaluation.error_quantiles(*_load_model_and_test_set(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each user's recommendations against the holdout movies they liked."""
    movies, ratings = tables.read_all(spark, data_dir, "movies", "ratings")
    model = models.read(spark, data_dir)
    eligible = recommend.eligible_movies(model.movies, movies, ratings)
    return evaluation.ranking_metrics(model, eligible, *split.train_test_split(ratings))


RANKING_QUALITY_SQL = f"""
WITH {SPLIT_CTE}, {ELIGIBLE_CTE}, {lists("FROM user_factors", "FROM eligible", "FROM split WHERE NOT held_out")}
SELECT user_id, count(*) AS n_liked, count(place) AS n_hits,
       n_hits / 25 AS precision_at_25, n_hits / n_liked AS recall_at_25
FROM (SELECT DISTINCT user_id, movie_id FROM split WHERE held_out AND rating >= 4)
LEFT JOIN lists USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM user_factors) GROUP BY user_id"""
