"""Streaming jobs that ingest ratings and maintain rating aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reelwise import defaults
from reelwise.functions.movies import has_genre
from reelwise.functions.ratings import has_min_ratings
from reelwise.operators import merge, parsing, statistics
from reelwise.operators.parsing import RATING_LINES
from reelwise.sources import schemas, tables
from reelwise.streaming import sinks
from reelwise.streaming.sinks import LiveTable, UpsertTable


def ingest(
    rating_lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Ingest each raw line exactly once (see ``read_ingested_lines``) and return a live table of the parsed rows.

    Loaded rows and rejected lines are partitions of the same file sink, so they are committed atomically.
    """
    writer = parsing.classify_lines(rating_lines, RATING_LINES).writeStream.partitionBy(
        "outcome"
    )
    query = sinks.start(
        writer.format("parquet").option("path", f"{folder}/table"), folder, interval
    )
    return LiveTable(
        query,
        lambda: parsing.loaded_rows(
            read_ingested_lines(rating_lines.sparkSession, folder)
        ),
    )


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines committed by ``ingest``, for use with ``parsing.loaded_rows`` or ``parsing.rejected_lines``."""
    schema = parsing.classify_lines(
        tables.create_local_df(spark, [], schemas.LINES), RATING_LINES
    ).schema
    return spark.read.schema(schema).parquet(f"{folder}/table")


def latest_ratings(
    ratings: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest rating per (user, movie) pair, by event time rather than arrival order.

    There are about as many pairs as ratings, so they are kept in the output table instead of the state store.
    """
    table = latest_ratings_table(ratings.sparkSession, folder)
    writer = ratings.writeStream.foreachBatch(
        lambda df, batch_id: table.upsert(merge.latest_ratings(df), batch_id)
    )
    return LiveTable(sinks.start(writer, folder, interval), table.read)


def latest_ratings_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``latest_ratings``."""
    return UpsertTable(spark, folder, schemas.RATINGS, merge.latest_ratings)


def movie_stats(
    ratings: DataFrame,
    folder: str,
    interval: str | None = None,
    min_ratings: int = defaults.MIN_RATINGS,
) -> LiveTable:
    """Maintain (n_ratings, avg_rating, last_rated_at, supported) for each movie, using one state row per movie."""
    stats = (
        ratings.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("avg_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .withColumn("supported", has_min_ratings(min_ratings))
    )
    table = movie_stats_table(ratings.sparkSession, folder)
    writer = stats.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(sinks.start(writer, folder, interval), table.read)


def movie_stats_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``movie_stats``. A movie's latest row is the one with the highest rating count."""
    schema = "movie_id bigint, n_ratings bigint, avg_rating double, last_rated_at bigint, supported boolean"
    return UpsertTable(
        spark,
        folder,
        schema,
        lambda df: merge.greatest_per_key(df, "movie_id", "n_ratings"),
    )


def start_top_rated_in_genre(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    interval: str | None = None,
    genre: str = defaults.GENRE,
    k: int = defaults.TOP_K,
) -> LiveTable:
    """Publish the genre's top ``k`` titles after each batch as (place, title, n_ratings, avg_rating).

    Totals are maintained for every movie in the genre, so a title that re-enters the top ``k`` keeps all its ratings.
    Each batch writes one totals row per movie, only for movies in the genre that appear in that batch.
    """
    spark = ratings.sparkSession
    totals = genre_totals_table(spark, folder)
    table = top_rated_table(spark, folder)
    genre_movies = movies.filter(has_genre(genre)).select("movie_id").distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.upsert(
            statistics.compute_rating_totals(batch_df).join(
                genre_movies, "movie_id", "left_semi"
            ),
            batch_id,
        )
        table.replace(
            statistics.get_top_titles_in_genre(movies, totals.read(), genre, k),
            batch_id,
        )

    return LiveTable(
        sinks.start(ratings.writeStream.foreachBatch(process_batch), folder, interval),
        table.read,
    )


def genre_totals_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of ``compute_rating_totals`` results maintained by ``start_top_rated_in_genre``."""

    def sum_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in ("n_ratings", "stars"))
        )

    return UpsertTable(
        spark,
        f"{folder}/totals",
        "movie_id bigint, n_ratings bigint, stars double",
        sum_totals,
    )


def top_rated_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the output table of ``start_top_rated_in_genre``."""
    return UpsertTable(
        spark,
        folder,
        "place int, title string, n_ratings bigint, avg_rating double",
        lambda df: df,
    )
