"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwise.operators import parsing
from reelwise.plans import streams
from reelwise.sources import store, tables, workspace
from reelwise.streaming import ratings, sinks
from tests import awkward, brute_force
from tests.brute_force import read, vectors
from tests.support import assert_matches_sql, assert_same_rows, to_multiset, rows


class IncrementalFeed:
    """A copy of a data directory in which one table's rows are shuffled and delivered one part file at a time."""

    def __init__(self, data_dir: str, name: str, folder: Path, n_parts: int = 3):
        self.data_dir = str(
            shutil.copytree(
                data_dir,
                folder / "data",
                ignore=shutil.ignore_patterns(f"{name}.parquet"),
            )
        )
        self._table = Path(tables.path(self.data_dir, name))
        self._table.mkdir()
        source_table = pq.read_table(tables.path(data_dir, name))
        shuffled_indices = random.Random(1).sample(
            range(len(source_table)), len(source_table)
        )
        self._parts = [
            source_table.take(shuffled_indices[part::n_parts])
            for part in range(n_parts)
        ]

    def deliver(self) -> str:
        pq.write_table(
            self._parts.pop(), self._table / f"part-{len(self._parts)}.parquet"
        )
        return self.data_dir


def run_with_a_replayed_batch(spark, plan, feed: IncrementalFeed, out: str):
    """Run the plan after each part file, simulating a crash by deleting the second batch's checkpoint commit."""
    for _ in range(2):
        plan(spark, feed.deliver(), out)
    for commit_file in ("1", ".1.crc"):
        Path(out, "checkpoint", "commits", commit_file).unlink()
    plan(spark, feed.data_dir, out)
    return plan(spark, feed.deliver(), out)


@pytest.mark.parametrize(
    "name, source",
    [
        ("stream_latest_ratings", "ratings"),
        ("stream_movie_stats", "ratings"),
        ("stream_top_rated_in_genre", "ratings"),
        ("stream_model_error", "ratings"),
    ],
)
def test_restarts_and_replays_are_idempotent(
    spark, awkward_dir, tmp_path, out, name, source
):
    result = run_with_a_replayed_batch(
        spark,
        getattr(streams, name),
        IncrementalFeed(awkward_dir, source, tmp_path),
        out,
    )
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), awkward_dir)


def test_top_rated_stream_stores_totals_only_for_movies_in_genre(
    spark, awkward_dir, out
):
    streams.stream_top_rated_in_genre(spark, awkward_dir, out)
    in_genre = {
        movie_id
        for movie_id, _, genres in read(awkward_dir, "movies")
        if "Mystery" in (genres or "")
    }
    rated = {
        movie_id
        for _, movie_id, rating, _ in read(awkward_dir, "ratings")
        if None not in (movie_id, rating)
    }
    assert (
        {
            row.movie_id
            for row in ratings.genre_totals_table(spark, out).read().collect()
        }
        == in_genre & rated
        < rated
    )


def test_profile_batch_reads_history_once(spark, awkward_dir, out, monkeypatch):
    history_reads = []

    def spy_on(write_fn):
        def wrapper(df, *args, **kwargs):
            history_reads.extend(
                {
                    uri.partition("/table/")[0]
                    for uri in df.inputFiles()
                    if "/profiles/" in uri
                }
            )
            return write_fn(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(workspace, "_write_and_read", spy_on(workspace._write_and_read))
    monkeypatch.setattr(store, "publish", spy_on(store.publish))
    streams.stream_new_user_recommendations(spark, awkward_dir, out)
    assert len(history_reads) == 1


def test_each_line_is_ingested_or_rejected_exactly_once(
    spark, awkward_dir, tmp_path, out
):
    result = run_with_a_replayed_batch(
        spark,
        streams.stream_ingest_ratings,
        IncrementalFeed(awkward_dir, "rating_lines", tmp_path),
        out,
    )
    assert_matches_sql(result, streams.STREAM_INGEST_RATINGS_SQL, awkward_dir)
    batch_result = parsing.classify_lines(
        tables.read(spark, awkward_dir, "rating_lines"), parsing.RATING_LINES
    )
    assert to_multiset(
        parsing.rejected_lines(ratings.read_ingested_lines(spark, out))
    ) == to_multiset(parsing.rejected_lines(batch_result))


def compute_fold_in_recommendations(data_dir: str) -> list[tuple]:
    profiles = read(data_dir, "new_user_ratings")
    movies = vectors(read(data_dir, "movie_factors"))
    users = brute_force.als_half_step(
        [
            row
            for row in brute_force.drop_incomplete_ratings(profiles)
            if row[1] in movies
        ],
        movies,
        20,
    )
    return brute_force.compute_top_k(
        users, brute_force.filter_eligible_movies(data_dir), profiles, decimals=9
    )


def test_recommendations_use_full_profile_history(spark, awkward_dir, tmp_path, out):
    feed = IncrementalFeed(awkward_dir, "new_user_ratings", tmp_path)
    result = run_with_a_replayed_batch(
        spark, streams.stream_new_user_recommendations, feed, out
    )
    assert_same_rows(rows(result), compute_fold_in_recommendations(awkward_dir))


def test_recommendations_on_generated_and_empty_data(spark, data_root, empty_dir):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(
        rows(streams.stream_new_user_recommendations(spark, data_dir)),
        compute_fold_in_recommendations(data_dir),
    )
    assert rows(streams.stream_new_user_recommendations(spark, empty_dir)) == []


def test_recommendations_are_removed_when_last_candidate_is_rated(spark, tmp_path, out):
    rows_by_table = {
        "ratings": [(n, movie_id, 3.0, 0) for n in range(25) for movie_id in (1, 2)],
        "movies": [(1, "One", ""), (2, "Two", "")],
        "movie_factors": [(1, [1.0, 0.0]), (2, [1.0, 1.0])],
        "new_user_ratings": [(0, 1, 4.0), (0, 2, 4.0)],
    }
    (tmp_path / "whole").mkdir()
    feed = IncrementalFeed(
        awkward.write_tables(str(tmp_path / "whole"), rows_by_table),
        "new_user_ratings",
        tmp_path,
        n_parts=2,
    )
    assert [
        streams.stream_new_user_recommendations(spark, feed.deliver(), out).count()
        for _ in range(2)
    ] == [1, 0]


def test_running_stream_publishes_as_ratings_arrive(spark, awkward_dir, tmp_path, out):
    feed = IncrementalFeed(awkward_dir, "ratings", tmp_path)
    stream = ratings.movie_stats(
        tables.read_stream(spark, feed.data_dir, "ratings"), out, interval="1 second"
    )
    try:
        totals = [stream.read().count()]
        for _ in range(3):
            feed.deliver()
            stream.query.processAllAvailable()
            totals.append(
                ratings.movie_stats_table(spark, out)
                .read()
                .agg(F.sum("n_ratings"))
                .first()[0]
            )
    finally:
        stream.query.stop()
    assert 0 == totals[0] < totals[1] < totals[2] < totals[3]
    assert_matches_sql(stream.read(), streams.STREAM_MOVIE_STATS_SQL, awkward_dir)


def test_upsert_table_compacts_and_deletes_only_its_own_files(spark, out, monkeypatch):
    monkeypatch.setattr(sinks, "FAN_IN", 3)

    def upsert_batches(batch_ids: range) -> sinks.UpsertTable:
        table = sinks.UpsertTable(
            spark,
            out,
            "key int, n bigint",
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        )
        for batch_id in batch_ids:
            table.upsert(
                tables.create_local_df(spark, [(batch_id % 2, 1)], "key int, n bigint"),
                batch_id,
            )
        return table

    upsert_batches(range(2))
    previous_run_entries = set(os.listdir(f"{out}/table"))
    table = upsert_batches(range(1, 14))
    assert sorted(rows(table.read())) == [(0, 7), (1, 7)]
    assert len(store.require_latest_version(spark, f"{out}/table").notes["beside"]) == 3
    assert (
        previous_run_entries < set(os.listdir(f"{out}/table"))
        and len(os.listdir(f"{out}/table")) == 8
    )
