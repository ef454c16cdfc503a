"""Item-based collaborative filtering on co-occurring likes, without a trained model.

A movie's *fans* are the users who ever rated it at or above the like threshold. Movies are compared by the Jaccard
similarity of their fan sets. All counts are exact, and no user is excluded for having too many likes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from reelwise import defaults
from reelwise.operators import recommend
from reelwise.operators.joins import lookup_join, lookup_joins, with_size_stats
from reelwise.operators.ranking import top_k_per_group
from reelwise.operators.split import USER_MOVIE_KEY
from reelwise.sources.workspace import ScratchTables, materialize

# Each user's likes are hashed into baskets of about this many movies, so any pair of baskets fits in a single task.
BASKET_MOVIES = 256

# Summed similarities have floating-point error, so scores are rounded to this many decimals to detect ties.
_TIE_DECIMALS = 9


def neighbours(
    movies: DataFrame,
    ratings: DataFrame,
    like_threshold: float = defaults.LIKE_THRESHOLD,
    min_common: int = defaults.MIN_COMMON_FANS,
    k: int = defaults.TOP_K,
    min_ratings: int = defaults.MIN_RATINGS,
) -> DataFrame:
    """Find each supported movie's top-k neighbours: (movie_id, place, other_movie_id, n_common, similarity).

    Pair counts are quadratic in a user's likes, so heavy users would generate nearly all pairs. Since neighbours need
    ``min_common`` shared fans, the ``min_common - 1`` heaviest users can safely be skipped during pair generation.
    They are instead collected per movie and added to the counts of the pairs generated by the remaining users.
    """
    if min_common < 1:
        raise ValueError(f"Neighbours need at least one common fan, not {min_common}")
    scratch = ScratchTables(ratings.sparkSession)
    supported = with_size_stats(
        recommend.supported_movies(movies, ratings, min_ratings).select("movie_id"),
        "supported-movies",
    )
    liked = (
        ratings.filter(col("rating") >= like_threshold).select(*USER_MOVIE_KEY).dropna()
    )
    likes = scratch.materialize(
        lookup_join(liked, supported, "movie_id", "left_semi").distinct(), "likes"
    )
    users = (
        likes.groupBy("user_id")
        .agg(count("*").alias("n_likes"))
        .filter(col("n_likes") > 1)
    )
    users = scratch.materialize(users, "users")
    heavy_users = users.orderBy(desc("n_likes"), "user_id").take(min_common - 1)
    is_heavy_user = col("user_id").isin([user.user_id for user in heavy_users])

    heavy_user_ids = collect_list(when(is_heavy_user, col("user_id"))).alias(
        "busy_fans"
    )
    fans = materialize(
        likes.groupBy("movie_id").agg(count("*").alias("n_fans"), heavy_user_ids),
        "fans",
    )
    pair_counts = scratch.materialize(
        _pair_counts(likes, users.filter(~is_heavy_user), scratch), "pair-counts"
    )
    other_fans = fans.toDF(*(f"other_{name}" for name in fans.columns))
    n_common = col("n") + size(array_intersect("busy_fans", "other_busy_fans"))
    pairs = lookup_joins(
        pair_counts, {"movie_id": fans, "other_movie_id": other_fans}
    ).select(
        "movie_id",
        "other_movie_id",
        n_common.alias("n_common"),
        (n_common / (col("n_fans") + col("other_n_fans") - n_common)).alias(
            "similarity"
        ),
    )
    pairs = materialize(pairs.filter(col("n_common") >= min_common), "similar-pairs")
    scratch.clear()
    symmetric_pairs = pairs.union(
        pairs.select("other_movie_id", "movie_id", "n_common", "similarity")
    )
    return top_k_per_group(
        symmetric_pairs, "movie_id", [desc("similarity"), asc("other_movie_id")], k
    )


def lists(
    neighbours: DataFrame,
    profiles: DataFrame,
    like_threshold: float = defaults.LIKE_THRESHOLD,
    k: int = defaults.TOP_K,
) -> DataFrame:
    """Return each profile's top-k unseen movies: (user_id, place, movie_id, score, n_favourites, because_movie_id).

    A candidate's score is the sum of its similarities to the user's favourites that have it as a neighbour; the most
    similar of these is ``because_movie_id``. Ties are broken by ascending id. Users with no candidates are omitted.
    """
    favourites = (
        profiles.filter(col("rating") >= like_threshold)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )
    scored = (
        lookup_join(favourites, materialize(neighbours, "neighbours"), "movie_id")
        .groupBy("user_id", "other_movie_id")
        .agg(
            F.sum("similarity").alias("score"),
            count("*").alias("n_favourites"),
            min_by("movie_id", struct(-col("similarity"), "movie_id")).alias(
                "because_movie_id"
            ),
        )
        .withColumnRenamed("other_movie_id", "movie_id")
        .join(
            profiles.select(*USER_MOVIE_KEY).distinct(),
            list(USER_MOVIE_KEY),
            "left_anti",
        )
    )
    return top_k_per_group(
        scored, "user_id", [F.round("score", _TIE_DECIMALS).desc(), asc("movie_id")], k
    )


def _pair_counts(
    likes: DataFrame, users: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Count movie co-occurrences in the given users' likes: (movie_id, other_movie_id, n), with the smaller id first."""
    basket = pmod(xxhash64("movie_id"), ceil(col("n_likes") / BASKET_MOVIES)).alias(
        "basket"
    )
    baskets = lookup_join(likes, users, "user_id").groupBy("user_id", "n_likes", basket)
    baskets = scratch.materialize(
        baskets.agg(collect_list("movie_id").alias("ones")), "baskets"
    )

    split_baskets = baskets.filter(col("n_likes") > BASKET_MOVIES).drop("n_likes")
    # Set the partition count explicitly so AQE does not coalesce these small partitions, which explode into many pairs.
    n_partitions = int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    basket_pairs = (
        split_baskets.join(split_baskets.toDF("user_id", "later", "others"), "user_id")
        .filter(col("basket") < col("later"))
        .unionByName(
            baskets.drop("n_likes").withColumns(
                {"later": col("basket"), "others": col("ones")}
            )
        )
        .repartition(n_partitions, "user_id", "basket", "later")
    )
    return (
        basket_pairs.withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter((col("basket") < col("later")) | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("movie_id"),
            greatest("one", "other").alias("other_movie_id"),
        )
        .agg(count("*").alias("n"))
    )
