"""Brute-force reference implementations for validating the distributed numerical operators."""

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from reelwise.sources import tables

Vectors = dict[int, np.ndarray]


def read(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(tables.path(data_dir, name)).to_pylist()
    ]


def vectors(rows) -> Vectors:
    """Map each row's ID (first field) to its feature vector (last field)."""
    return {row[0]: np.array(row[-1], dtype=float) for row in rows}


def drop_incomplete_ratings(rows) -> list[tuple]:
    return [row[:3] for row in rows if None not in row[:3]]


def position(user_id: int, movie_id: int, seed: int = 42) -> float:
    return (
        int(hashlib.md5(f"{seed}:{user_id}:{movie_id}".encode()).hexdigest()[:8], 16)
        / 2**32
    )


def train_test_split(
    rows, train_fraction: float = 0.8
) -> tuple[list[tuple], list[tuple]]:
    splits = [], []
    for row in drop_incomplete_ratings(rows):
        splits[position(*row[:2]) >= train_fraction].append(row)
    return splits


def swap_user_and_movie(rows) -> list[tuple]:
    return [(movie_id, user_id, rating) for user_id, movie_id, rating in rows]


def als_half_step(
    rows, fixed_factors: Vectors, rank: int, reg_param: float = 0.1
) -> Vectors:
    """Solve regularized least squares for each ID in the first column. Missing fixed factors are zero vectors."""
    groups = defaultdict(list)
    for key, fixed_id, rating in rows:
        groups[key].append((fixed_factors.get(fixed_id, np.zeros(rank)), rating))
    factors = {}
    for key, pairs in groups.items():
        design, target = (np.array(part) for part in zip(*pairs))
        factors[key] = np.linalg.solve(
            design.T @ design + reg_param * len(pairs) * np.eye(rank), design.T @ target
        )
    return factors


def run_als_iterations(
    rows, movies: Vectors, rank: int, iterations: int, reg_param: float = 0.1
) -> list[tuple[Vectors, Vectors]]:
    history = []
    for _ in range(iterations):
        users = als_half_step(rows, movies, rank, reg_param)
        movies = als_half_step(swap_user_and_movie(rows), users, rank, reg_param)
        history.append((users, movies))
    return history


def rmse(pairs) -> float:
    return float(
        np.sqrt(np.mean([(actual - predicted) ** 2 for actual, predicted in pairs]))
    )


def movie_means(rows) -> dict[int, float]:
    ratings_by_movie = defaultdict(list)
    for _, movie_id, rating in rows:
        ratings_by_movie[movie_id].append(rating)
    return {
        movie_id: sum(ratings) / len(ratings)
        for movie_id, ratings in ratings_by_movie.items()
    }


def scorable(train, test) -> list[tuple]:
    """Return the test rows whose user and movie both appear in the training set."""
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    return [row for row in test if row[0] in users and row[1] in movies]


def baseline_rmse(train, test) -> float:
    means = movie_means(train)
    return rmse(
        (rating, means[movie_id]) for _, movie_id, rating in scorable(train, test)
    )


def filter_eligible_movies(data_dir: str, movies: Vectors | None = None) -> Vectors:
    rating_counts = defaultdict(int)
    for row in read(data_dir, "ratings"):
        rating_counts[row[1]] += 1
    catalog_ids = {row[0] for row in read(data_dir, "movies")}
    movies = movies or vectors(read(data_dir, "movie_factors"))
    return {
        key: vector
        for key, vector in movies.items()
        if key in catalog_ids and rating_counts[key] >= 25
    }


def compute_top_k(
    queries: Vectors, items: Vectors, seen, k: int = 25, decimals: int = 12
) -> list[tuple]:
    """Return each query's top ``k`` items as (query, place, item, score), excluding ``seen`` (query, item) pairs."""
    seen = {row[:2] for row in seen}
    item_matrix = np.array(list(items.values()))
    results = []
    for query, vector in queries.items():
        scores = (item_matrix * vector).sum(axis=1).tolist() if items else []
        unseen = [
            (item, score)
            for item, score in zip(items, scores)
            if (query, item) not in seen
        ]
        ranked = sorted(
            (-round(score, decimals), item, score) for item, score in unseen
        )
        results += [
            (query, place, item, score)
            for place, (_, item, score) in enumerate(ranked[:k], start=1)
        ]
    return results


def assert_close_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.linalg.norm(actual[key] - vector)
            <= tolerance * np.linalg.norm(vector) + 1e-12
        ), key


def compute_recall(
    actual: list[tuple], queries: Vectors, items: Vectors, seen, k: int = 25
) -> float:
    """Return the fraction of rows that reach the exact top-k cutoff score, asserting they are otherwise correct."""
    exact = compute_top_k(queries, items, seen, k)
    actual = sorted(actual)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    pairs = {(query, item) for query, _, item, _ in actual}
    assert len(pairs) == len(actual) and not pairs & {row[:2] for row in seen}
    assert all(
        abs(score - queries[query] @ items[item]) < 1e-9
        for query, _, item, score in actual
    )
    cutoff_scores = {query: score for query, _, _, score in exact}
    return float(
        np.mean([score >= cutoff_scores[query] - 1e-9 for query, _, _, score in actual])
    )
