"""Tests for movie co-occurrence counts when some users have a very large number of likes."""

from reelwise.operators import shared_likes
from tests.support import rows, table


def test_heavy_user_is_counted_but_excluded_from_pair_generation(spark, monkeypatch):
    heavy_user = spark.range(200_000).selectExpr(
        "0L AS user_id", "id AS movie_id", "5D AS rating", "0L AS rated_at"
    )
    ratings = heavy_user.union(
        table(
            spark,
            "ratings",
            [(1, 1, 4.0, 0), (1, 2, 4.0, 0), (2, 2, 10.0, 0), (2, 3, 3.5, 0)],
        )
    )
    captured, original = [], shared_likes._pair_counts
    monkeypatch.setattr(
        shared_likes,
        "_pair_counts",
        lambda *args: captured.extend(rows(args[1])) or original(*args),
    )
    actual = shared_likes.neighbours(
        heavy_user.select("movie_id"), ratings, min_common=2, min_ratings=1
    )
    assert sorted(rows(actual)) == [
        (1, 1, 2, 2, 2 / 3),
        (2, 1, 1, 2, 2 / 3),
    ] and captured == [(1, 2)]
