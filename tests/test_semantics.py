"""Tests for operator semantics, using datasets small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from reelwise.functions.ratings import half_star
from reelwise.operators import evaluation, recommend, split, statistics, titles
from reelwise.operators.model import FactorModel
from reelwise.plans.titles import title_rating_pairs
from reelwise.sources import tables
from tests import brute_force
from tests.support import to_multiset, rows, table


def make_rank_one_model(
    spark, users: dict[int, float], movies: dict[int, float]
) -> FactorModel:
    """Build a rank-1 model from scalar user and movie factors."""
    user_rows, movie_rows = (
        [(key, [value]) for key, value in factors.items()]
        for factors in (users, movies)
    )
    return FactorModel(
        table(spark, "user_factors", user_rows),
        table(spark, "movie_factors", movie_rows),
        1,
    )


def test_half_star_rounding_does_not_clamp_or_return_negative_zero(spark):
    values = tables.create_local_df(
        spark, [(value,) for value in (2.25, 2.75, 5.4, -0.3, -0.1)], "p double"
    )
    actual = rows(
        values.select(half_star(col("p")), half_star(col("p"), ties_to_whole=False))
    )
    assert str(actual) == str(
        [(2.0, 2.5), (3.0, 3.0), (5.5, 5.5), (-0.5, -0.5), (0.0, 0.0)]
    )


def test_genre_and_year_filters_are_literal_and_case_sensitive(spark):
    movies = table(
        spark,
        "movies",
        [
            (1, "2018 Days (1999)", "mystery"),
            (2, "Gap (2017)", "100%"),
            (3, "Both (2016) (2018)", "Mystery-Noir"),
        ],
    )
    assert (
        rows(titles.filter_by_genre(movies))
        == rows(titles.filter_by_years(movies))
        == [("Both (2016) (2018)",)]
    )
    assert rows(titles.filter_by_genre(movies, "%")) == [("Gap (2017)",)]
    assert rows(titles.filter_by_years(movies, [])) == []


def test_year_filter_applies_only_to_two_star_ratings(spark):
    movies = table(spark, "movies", [(1, "Old (1995)", ""), (2, "New (2001)", "")])
    ratings = table(
        spark,
        "ratings",
        [(1, movie_id, rating, 0) for movie_id in (1, 2) for rating in (1.0, 1.5, 2.0)],
    )
    assert to_multiset(titles.filter_low_rated(movies, ratings)) == {
        ("Old (1995)",): 2,
        ("New (2001)",): 1,
    }
    assert rows(titles.count_low_ratings_for_year(movies, ratings)) == [
        ("Old (1995)", 2)
    ]


def test_ratings_are_aggregated_across_movies_with_same_title(spark):
    movies = table(spark, "movies", [(1, "Same", "Mystery"), (2, "Same", "Mystery")])
    totals = statistics.compute_rating_totals(
        table(spark, "ratings", [(1, 1, 5.0, 0), (1, 2, 1.0, 0), (2, 2, 3.0, 0)])
    )
    assert rows(statistics.compute_avg_rating_by_title(movies, totals)) == [
        ("Same", 2, 3, 3.0)
    ]


def test_equal_means_tie_despite_floating_point_error(spark):
    movies = table(
        spark,
        "movies",
        [(1, "A", "Mystery"), (2, "B", "Mystery"), (3, None, "Mystery")],
    )
    ratings = table(
        spark, "ratings", [(1, movie_id, 0.1, 0) for movie_id in (1, 2, 2, 2, 3)]
    ).coalesce(1)
    ranked = statistics.get_top_titles_in_genre(
        movies, statistics.compute_rating_totals(ratings)
    ).collect()
    assert [row.title for row in ranked] == ["A", "B", None] and ranked[
        0
    ].avg_rating < ranked[1].avg_rating


def test_title_rating_pairs_sort_by_rating_descending_with_nulls_last(
    spark, awkward_dir
):
    pairs = rows(title_rating_pairs(spark, awkward_dir))
    assert pairs == sorted(
        pairs,
        key=lambda pair: (pair[1] is None, -(pair[1] or 0), pair[0] is None, pair[0]),
    )


def test_error_metrics_exclude_cold_start_pairs(spark):
    model = make_rank_one_model(spark, {1: 1.0}, {1: 3.1, 2: 2.2})
    test = table(
        spark, "new_user_ratings", [(1, 1, 4.0), (1, 2, 2.0), (1, 3, 5.0), (2, 1, 5.0)]
    )
    assert rows(evaluation.compute_error_metrics(model, test)) == [
        (2, 2, 0.5, 0.5**0.5)
    ]


def test_duplicate_pair_counts_twice_in_metrics_and_fans_out_in_join(spark):
    model = make_rank_one_model(spark, {1: 1.0}, {1: 3.0})
    test = table(spark, "new_user_ratings", [(1, 1, 4.0)] * 2)
    assert evaluation.compute_error_metrics(model, test).first().n == 2
    assert (
        evaluation.join_predictions(
            test, evaluation.prediction_table(model, test)
        ).count()
        == 4
    )


def test_seen_and_rarely_rated_movies_are_filtered_before_top_k(spark):
    model = make_rank_one_model(
        spark, {0: 1.0}, {1: 9.0, 2: 8.0, 3: 7.0, 4: 6.0, 5: 6.0, 6: 6.0}
    )
    movies = table(
        spark,
        "movies",
        [(movie_id, f"M{movie_id}", "") for movie_id in (1, 2, 6, 5, 4)],
    )
    ratings = table(
        spark,
        "ratings",
        [
            (n, movie_id, 3.0, 0)
            for movie_id in range(1, 7)
            for n in range(25 - (movie_id == 2))
        ],
    )
    profiles = table(
        spark, "new_user_ratings", [(0, 1, None), (0, None, 3.0), (9, 4, 3.0)]
    )
    recommendations = rows(
        recommend.top_k_for_user(model, movies, ratings, profiles, k=2)
    )
    assert recommendations == [(1, 4, "M4", 6.0, 25), (2, 5, "M5", 6.0, 25)]
    assert rows(
        recommend.top_k_for_profiles(model, movies, ratings, profiles, k=2)
    ) == [(0, 1, 4, 6.0), (0, 2, 5, 6.0)]
    assert (
        rows(recommend.top_k_for_user(model, movies, ratings, profiles, user_id=9))
        == []
    )


def test_weighted_split_is_deterministic_given_seed_and_weights(spark):
    pairs = spark.range(3000).select(
        (col("id") - 5).alias("user_id"), (col("id") * 2**40).alias("movie_id")
    )
    weights = {"a": 0.1, "none": 0, "b": 0.2, "c": 0.1}
    actual = to_multiset(split.weighted_split(pairs, weights, seed=7))
    assert actual == to_multiset(
        split.weighted_split(pairs.repartition(7), weights, seed=7)
    )
    for user_id, movie_id, split_name in actual:
        position = brute_force.position(user_id, movie_id, seed=7)
        assert split_name == (
            "a" if position < 0.25 else "b" if position < 0.75 else "c"
        )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_weighted_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        split.weighted_split(table(spark, "ratings", []), weights)
