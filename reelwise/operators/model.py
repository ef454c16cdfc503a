"""Scoring with a matrix factorization model stored as user and movie factor DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from reelwise import defaults
from reelwise.functions import vectors
from reelwise.operators.joins import SHARD_ROWS, grid_join


def infer_rank(factors: DataFrame) -> int:
    """Infer the rank from the first ``features`` vector, assuming all vectors have the same length."""
    row = factors.select(size("features")).first()
    return row[0] if row else defaults.RANK


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors of length ``rank``, whose dot product is the predicted rating.

    ``users`` has the columns user_id and features; ``movies`` has movie_id and features. A newly trained model
    also has ``n_ratings`` in both. The factors can come from any source, including Spark ML's ALS.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add the unrounded, unclamped ``prediction`` to rows that have a user_id and a movie_id.

        Cold-start pairs, where either id has no factors, are dropped, or get a null prediction if ``keep_cold`` is set.
        """
        how = "left" if keep_cold else "inner"
        users = self.users.select("user_id", col("features").alias("_user_vector"))
        movies = self.movies.select("movie_id", col("features").alias("_movie_vector"))
        shard_rows = SHARD_ROWS * defaults.RANK // max(self.rank, defaults.RANK)
        joined = grid_join(
            pairs, {"user_id": users, "movie_id": movies}, how, shard_rows
        )
        prediction = vectors.dot("_user_vector", "_movie_vector", self.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def as_table(self) -> DataFrame:
        """Union a trained model's user and movie factors into rows of (side, id, n_ratings, features)."""

        def label_factors(factors: DataFrame, side: str) -> DataFrame:
            return factors.select(
                lit(side).alias("side"),
                col(f"{side}_id").alias("id"),
                "n_ratings",
                "features",
            )

        return label_factors(self.users, "user").unionByName(
            label_factors(self.movies, "movie")
        )
