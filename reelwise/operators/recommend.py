"""Top-k recommendations of unseen movies, for a single user or all users.

A movie is *eligible* if it is in the catalog, has a factor vector and meets the minimum rating count. A movie is
*seen* if the user has any row for it, regardless of rating. Both filters are applied before top-k selection, so
excluded movies do not use up result slots. Ties are broken by ascending movie_id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, avg, col, count, desc, lit

from reelwise import defaults
from reelwise.functions import vectors
from reelwise.functions.movies import has_genre
from reelwise.functions.ratings import has_min_ratings
from reelwise.functions.top_scores import Goal
from reelwise.operators import statistics, titles
from reelwise.operators.joins import lookup_join, with_size_stats
from reelwise.operators.model import FactorModel
from reelwise.operators.ranking import top_k, top_k_per_group
from reelwise.operators.search import VectorIndex
from reelwise.sources.workspace import materialize

# Number of cells an approximate search probes, as a multiple of the square root of the cell count. Higher values
# increase both cost and recall. At 5, recall is 96% to 99% for vectors of rank 20.
DEFAULT_SEARCH_EFFORT = 5.0


def unrated_movies(
    movies: DataFrame, profiles: DataFrame, user_id: int = defaults.NEW_USER_ID
) -> DataFrame:
    """Return the catalog movies that are not in the user's profile: (user_id, movie_id, title)."""
    seen_ids = profiles.filter(col("user_id") == user_id).select("movie_id").distinct()
    unrated = titles.deduplicate_movies(movies).join(seen_ids, "movie_id", "left_anti")
    return unrated.select(
        lit(user_id).cast("bigint").alias("user_id"), "movie_id", "title"
    )


def score_unrated(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    user_id: int = defaults.NEW_USER_ID,
    min_ratings: int = 1,
) -> DataFrame:
    """Score every eligible movie the user has not rated: (movie_id, title, prediction, n_ratings)."""
    # Use a scalar subquery to send the user's vector to every task without joining on a constant key.
    user_vector = (
        model.users.filter(col("user_id") == user_id).select("features").scalar()
    )
    prediction = vectors.dot("user_vector", "features", model.rank)
    return (
        unrated_movies(movies, profiles, user_id)
        .join(
            statistics.rating_counts(ratings).filter(has_min_ratings(min_ratings)),
            "movie_id",
        )
        .join(model.movies.select("movie_id", "features"), "movie_id")
        .withColumn("user_vector", user_vector)
        .filter(col("user_vector").isNotNull())
        .select("movie_id", "title", prediction.alias("prediction"), "n_ratings")
    )


def top_k_for_user(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    user_id: int = defaults.NEW_USER_ID,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Return the top-k recommendations for one user: (place, movie_id, title, prediction, n_ratings)."""
    scored = score_unrated(model, movies, ratings, profiles, user_id, min_ratings)
    return top_k(scored, [desc("prediction"), asc("movie_id")], k)


def eligible_movies(
    movie_factors: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Return the movies eligible for recommendation: (movie_id, n_ratings, features)."""
    return supported_movies(movies, ratings, min_ratings).join(
        movie_factors.select("movie_id", "features"), "movie_id"
    )


def supported_movies(
    movies: DataFrame, ratings: DataFrame, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the distinct catalog movies that meet the minimum rating count: (movie_id, n_ratings)."""
    return _filter_known_movies(
        statistics.rating_counts(ratings).filter(has_min_ratings(min_ratings)), movies
    )


def filter_user_factors(user_factors: DataFrame, users: DataFrame) -> DataFrame:
    """Filter the factors to the user ids in ``users``, adding size statistics for search planning."""
    return with_size_stats(
        user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi"),
        "named-users",
    )


def index_movies(
    eligible: DataFrame, rank: int, effort: float | None = None
) -> VectorIndex:
    """Build a reusable vector index of eligible movies for ``lists``. Setting ``effort`` enables approximate search."""
    return VectorIndex.build(
        eligible.withColumnRenamed("movie_id", "item_id"), rank, effort
    )


def lists(
    user_factors: DataFrame,
    index: VectorIndex,
    seen: DataFrame,
    k: int = defaults.TOP_K,
    tie_decimals: int | None = None,
) -> DataFrame:
    """Search the index for each user's top-k unseen movies: (user_id, place, movie_id, prediction).

    An approximate index has slightly lower recall, but returns as many results, and predictions are exact dot products.
    """
    queries = user_factors.select(col("user_id").alias("query_id"), "features")
    seen = seen.select(
        col("user_id").alias("query_id"), col("movie_id").alias("item_id")
    )
    return index.search(queries, seen, Goal(k, tie_decimals)).toDF(
        "user_id", "place", "movie_id", "prediction"
    )


def top_k_for_all_users(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    seen: DataFrame,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
    effort: float | None = None,
) -> DataFrame:
    """Return the top-k ``lists`` for every user in the model. The search is exact unless ``effort`` is set."""
    index = index_movies(
        eligible_movies(model.movies, movies, ratings, min_ratings), model.rank, effort
    )
    return lists(model.users, index, seen, k)


def top_k_for_profiles(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Return the top-k ``lists`` for users with both a profile and factors. Only movies in the profile count as seen."""
    index = index_movies(
        eligible_movies(model.movies, movies, ratings, min_ratings), model.rank
    )
    return lists(filter_user_factors(model.users, profiles), index, profiles, k)


def top_k_in_genre(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    genre: str = defaults.GENRE,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Run ``top_k_for_profiles`` on a single genre and add movie titles."""
    top_movies = top_k_for_profiles(
        model, movies.filter(has_genre(genre)), ratings, profiles, k, min_ratings
    )
    with_titles = lookup_join(
        top_movies,
        with_size_stats(titles.deduplicate_movies(movies), "titles"),
        "movie_id",
        costly=True,
    )
    return with_titles.select("user_id", "place", "movie_id", "title", "prediction")


def top_k_with_fallback(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Return the top-k movies for every profile, with a cold-start fallback: (user_id, place, movie_id, score, source).

    The source is 'model' for users with factors. For cold-start users it is 'baseline', and the score is the movie's
    mean rating. The baseline is a rank-1 model where every user vector is ``[1]``, so both use the same search.
    """
    rating_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean")
    )
    supported = materialize(
        _filter_known_movies(rating_stats.filter(has_min_ratings(min_ratings)), movies),
        "supported-movies",
    )

    model_index = index_movies(
        supported.join(model.movies.select("movie_id", "features"), "movie_id"),
        model.rank,
    )
    model_recs = lists(
        filter_user_factors(model.users, profiles), model_index, profiles, k
    ).withColumn("source", lit("model"))

    baseline_index = index_movies(
        supported.filter(col("mean").isNotNull()).withColumn("features", array("mean")),
        rank=1,
    )
    cold_start_users = (
        profiles.select("user_id").distinct().join(model.users, "user_id", "left_anti")
    )
    baseline_recs = lists(
        cold_start_users.withColumn("features", array(lit(1.0))),
        baseline_index,
        profiles,
        k,
    )
    combined = model_recs.unionByName(
        baseline_recs.withColumn("source", lit("baseline"))
    )
    return combined.withColumnRenamed("prediction", "score")


def compute_exposure(
    model: FactorModel,
    movies: DataFrame,
    ratings: DataFrame,
    profiles: DataFrame,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Count how many profiles each eligible movie is recommended to, and report its best position."""
    eligible = materialize(
        eligible_movies(model.movies, movies, ratings, min_ratings), "eligible-movies"
    )
    top_movies = lists(
        filter_user_factors(model.users, profiles),
        index_movies(eligible, model.rank),
        profiles,
        k,
    )
    exposure = top_movies.groupBy("movie_id").agg(
        count("*").alias("n_lists"), F.min("place").alias("best_place")
    )
    return (
        eligible.select("movie_id", "n_ratings")
        .join(exposure, "movie_id", "left")
        .fillna({"n_lists": 0})
    )


def similar_movies(
    eligible: DataFrame,
    rank: int,
    k: int = defaults.TOP_K,
    effort: float = DEFAULT_SEARCH_EFFORT,
) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity: (movie_id, place, similar_movie_id, similarity).

    Zero vectors cannot be normalized and are excluded. The search is approximate; see ``DEFAULT_SEARCH_EFFORT``.
    """
    with_norm = eligible.withColumn("length", vectors.norm("features", rank)).filter(
        col("length") > 0
    )
    unit_vectors = with_norm.select(
        "movie_id", vectors.divide_by_scalar("features", "length", rank)
    ).toDF("query_id", "features")
    queries = materialize(unit_vectors, "directions")
    # Among movies with the same unit vector, only the k + 1 smallest ids can appear as neighbours.
    items = top_k_per_group(
        queries.withColumnRenamed("query_id", "item_id"),
        "features",
        [asc("item_id")],
        k + 1,
    )
    index = VectorIndex.build(items, rank, effort)
    self_pairs = queries.select("query_id", col("query_id").alias("item_id"))
    return index.search(queries, self_pairs, Goal(k)).toDF(
        "movie_id", "place", "similar_movie_id", "similarity"
    )


def _filter_known_movies(movie_stats: DataFrame, movies: DataFrame) -> DataFrame:
    return movie_stats.join(
        movies.select("movie_id").distinct(), "movie_id", "left_semi"
    )
