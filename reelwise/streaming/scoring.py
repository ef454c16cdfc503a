"""Streaming jobs that apply a saved model to incoming ratings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    floor,
    inline,
    lit,
    struct,
)

from reelwise import defaults
from reelwise.operators import als, evaluation, merge, recommend
from reelwise.operators.joins import lookup_join
from reelwise.operators.model import FactorModel, infer_rank
from reelwise.sources import schemas
from reelwise.sources.workspace import scratch_cleanup_scope, materialize
from reelwise.streaming import sinks
from reelwise.streaming.sinks import LiveTable, UpsertTable

# Folded-in vectors have floating-point error, so predictions equal to this many decimals are treated as ties.
TIE_DECIMALS = 9

_EPOCH = datetime.date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def model_error(
    ratings: DataFrame, model: FactorModel, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain daily model error metrics (see ``read_daily_errors``). Late ratings count toward their event date."""
    spark = ratings.sparkSession
    table = _error_totals_table(spark, folder)
    # Counting days since the epoch gives the UTC date regardless of the session time zone.
    rated_on = date_add(
        lit(_EPOCH), floor(col("rated_at") / _SECONDS_PER_DAY).cast("int")
    ).alias("rated_on")

    @scratch_cleanup_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            evaluation.error_totals(
                evaluation.score(model, batch_df, keep_cold=True), rated_on
            ),
            batch_id,
        )

    writer = ratings.dropna(subset=schemas.RATINGS.names).writeStream.foreachBatch(
        process_batch
    )
    return LiveTable(
        sinks.start(writer, folder, interval), lambda: read_daily_errors(spark, folder)
    )


def read_daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics accumulated by ``model_error`` as (rated_on, n, n_cold, mse, rmse)."""
    return evaluation.with_error_metrics(_error_totals_table(spark, folder).read())


def _error_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = "rated_on date, n bigint, n_cold bigint, squared_errors double"
    return UpsertTable(
        spark,
        folder,
        schema,
        lambda totals: evaluation.merge_error_totals(totals, "rated_on"),
    )


def start_new_user_recommendations(
    profiles: DataFrame,
    movie_factors: DataFrame,
    eligible_movies: DataFrame,
    folder: str,
    interval: str | None = None,
    k: int = defaults.TOP_K,
    reg_param: float = defaults.REG_PARAM,
) -> LiveTable:
    """Update recommendations as profile ratings arrive, without retraining (see ``read_current_recommendations``).

    Each batch is appended to a profile history table, which is scanned once per batch. Only users in the batch are
    folded in again, using their full profiles, and their recommendations are replaced from ``eligible_movies``.
    """
    spark = profiles.sparkSession
    rank = infer_rank(movie_factors)
    index = recommend.index_movies(eligible_movies, rank)
    history = UpsertTable(spark, f"{folder}/profiles", schemas.PROFILES, lambda df: df)
    table = _recommendations_table(spark, folder)

    @scratch_cleanup_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.upsert(batch_df, batch_id)
        users = materialize(batch_df.select("user_id").distinct(), "changed-users")
        user_ratings = materialize(
            lookup_join(history.read(), users, "user_id", "left_semi"),
            "changed-profiles",
        )
        user_factors = als.fold_in(user_ratings, movie_factors, rank, reg_param)
        recommendations = recommend.lists(
            user_factors, index, user_ratings, k, tie_decimals=TIE_DECIMALS
        )
        entry = struct("place", "movie_id", "prediction")
        # Write one row per user, even with no recommendations left, so the upsert replaces the entire previous list.
        entries = recommendations.groupBy("user_id").agg(
            collect_list(entry).alias("entries")
        )
        table.upsert(
            users.join(entries, "user_id", "left").withColumn(
                "batch", lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    writer = profiles.select(*schemas.PROFILES.names).writeStream.foreachBatch(
        process_batch
    )
    return LiveTable(
        sinks.start(writer, folder, interval),
        lambda: read_current_recommendations(spark, folder),
    )


def read_current_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``start_new_user_recommendations`` as (user_id, place, movie_id, prediction)."""
    return (
        _recommendations_table(spark, folder)
        .read()
        .select("user_id", inline("entries"))
    )


def _recommendations_table(spark: SparkSession, folder: str) -> UpsertTable:
    schema = "user_id bigint, entries array<struct<place: int, movie_id: bigint, prediction: double>>, batch bigint"
    return UpsertTable(
        spark, folder, schema, lambda df: merge.greatest_per_key(df, "user_id", "batch")
    )
