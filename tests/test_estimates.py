"""Tests that approximate aggregations stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from reelwise.plans import evaluation, statistics
from tests import brute_force
from tests.brute_force import read, vectors
from tests.support import rows


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def catalog_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    users = vectors(read(data_dir, "user_factors"))
    movies = vectors(read(data_dir, "movie_factors"))
    _, test = brute_force.train_test_split(read(data_dir, "ratings"))
    errors = np.sort(
        [
            abs(rating - users[u] @ movies[m])
            for u, m, rating in test
            if u in users and m in movies
        ]
    )
    actual = rows(evaluation.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (percentile, len(errors)) for percentile in (25, 50, 75, 90, 99)
    ]
    for percentile, n, error in actual:
        ranks = np.flatnonzero(np.isclose(errors, error, rtol=0, atol=1e-12)) + 1
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_approx_raters_per_genre_are_within_five_percent(spark, data_dir):
    genres = defaultdict(set)
    raters = defaultdict(list)
    for movie_id, _, raw_genres in read(data_dir, "movies"):
        genres[movie_id] |= {
            token.strip(" ") for token in (raw_genres or "").split("|")
        } - {""}
    for user_id, movie_id, _, _ in read(data_dir, "ratings"):
        for genre in genres[movie_id] if None not in (user_id, movie_id) else ():
            raters[genre].append(user_id)
    actual = rows(statistics.approx_raters_per_genre(spark, data_dir))
    assert {genre: n for genre, n, _ in actual} == {
        genre: len(users) for genre, users in raters.items()
    }
    assert all(
        estimate == pytest.approx(len(set(raters[genre])), rel=0.05, abs=2)
        for genre, _, estimate in actual
    )
