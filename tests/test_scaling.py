"""Tests that disk, shuffle and memory usage stay proportional to table size, using synthetic ratings and vectors."""

import glob
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, count, count_distinct, spark_partition_id

from reelwise.functions import arrays
from reelwise.functions.vectors import seeded_random_vector
from reelwise.operators import joins, split, statistics
from reelwise.operators.model import FactorModel
from reelwise.sources import tables, workspace
from tests.support import assert_same_rows, to_multiset, get_executed_plan, rows


@pytest.fixture
def ratings(spark):
    """Return 20,000 ratings across 4,000 users and 499 movies."""
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "id % 4000 AS user_id",
        "id % 499 AS movie_id",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )


@pytest.fixture
def shuffle_bytes_left(spark):
    """Return a function that sums the sizes of the shuffle files written during the test and still on disk."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[str]:
        return {
            path
            for local_dir in local_dirs
            for path in glob.glob(f"{local_dir}/*/shuffle_*.data")
        }

    def get_file_size(path: str) -> int:
        try:
            return os.path.getsize(path)
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_scope_exits(spark):
    first_scope = workspace.shuffle_cleanup_scope(spark)
    second_scope = workspace.shuffle_cleanup_scope(spark)
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(workspace._SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(workspace._SHUFFLE_CLEANUP_SETTING) == "false"


def test_delta_encoding_and_downcast_preserve_extreme_values():
    ids = np.array([-(2**63), -1, 0, 300, 2**63 - 1])
    assert arrays.delta_decode(arrays.delta_encode(ids)).tolist() == ids.tolist()
    assert arrays.downcast(np.array([0.5, 0.1, 1e300])).tolist() == [0.5, 0.1, 1e300]


def make_factors_df(spark, key: str, n: int, rank: int = 20):
    return spark.range(n).select(
        col("id").alias(key),
        seeded_random_vector("id", rank, len(key)).alias("features"),
    )


def test_predict_shuffles_ratings_once_without_sorting(spark, ratings, no_broadcast):
    model = FactorModel(
        make_factors_df(spark, "user_id", 3000),
        make_factors_df(spark, "movie_id", 400),
        20,
    )
    plan = get_executed_plan(model.predict(ratings, keep_cold=True))
    assert "Sort" not in plan and plan.count("ShuffledHashJoin") == 2
    assert "Exchange" not in plan[: plan.rindex("ShuffledHashJoin")]


@pytest.fixture
def skewed(spark):
    """Return skewed ratings with a hot user key, a hot movie key and null IDs. A third of the rows are identical."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 OR id % 7 = 0 THEN 1 WHEN id % 11 > 0 THEN id % 1100 END AS user_id",
        "CASE WHEN id % 3 = 0 OR id % 5 = 0 THEN 7 WHEN id % 13 > 0 THEN id % 350 END AS movie_id",
        "IF(id % 3 = 0, 3D, id % 4) AS rating",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_join_matches_regular_joins_and_distributes_duplicate_rows(
    spark, skewed, no_broadcast, how
):
    users = spark.range(1200).selectExpr("int(id % 1000) AS user_id", "id AS of_user")
    movies = spark.range(300).selectExpr("id AS movie_id", "-id AS of_movie")
    expected = skewed.join(users, "user_id", how).join(movies, "movie_id", how)
    joined = joins.grid_join(
        skewed, {"user_id": users, "movie_id": movies}, how, shard_rows=200
    )
    assert "_tile" in get_executed_plan(joined)
    assert to_multiset(joined.select(*expected.columns)) == to_multiset(expected)
    duplicates = joined.withColumn("task", spark_partition_id()).filter(
        "user_id = 1 AND movie_id = 7 AND rating = 3"
    )
    assert duplicates.select("task").distinct().count() >= 4


def test_user_summaries_scale_partitions_with_input_without_sorting(
    skewed, no_broadcast, monkeypatch
):
    monkeypatch.setattr(statistics, "_TASK_RATINGS", 1500, raising=False)
    summaries = statistics.summarize_user_ratings(skewed)
    valid_ratings = split.drop_incomplete_ratings(skewed)
    means = valid_ratings.groupBy("movie_id").agg(avg("rating").alias("mean"))
    agg_exprs = count("*"), count_distinct("movie_id"), avg("rating"), avg("mean")
    assert_same_rows(
        rows(summaries),
        rows(valid_ratings.join(means, "movie_id").groupBy("user_id").agg(*agg_exprs)),
    )
    assert (
        "Sort" not in get_executed_plan(summaries)
        and summaries.rdd.getNumPartitions() > 12
    )


def make_random_pairs(n: int, n_slices: int) -> pa.RecordBatch:
    """Generate ``n`` random pairs from ``n / 20`` users and 1,000 movies as input for the block layout."""
    rng = np.random.default_rng(3)
    users, movies = np.divmod(rng.choice(50 * n, n, replace=False), 1000)
    columns = {
        "id": users,
        "partner": movies,
        "count": np.ones(n, int),
        "total": rng.integers(1, 11, n) / 2,
    }
    partition_columns = {
        "slice": (users % n_slices).astype(np.int32),
        "partner_block": (movies % 4).astype(np.int32),
    }
    return pa.record_batch(
        columns
        | partition_columns
        | dict.fromkeys(("split", "summed"), np.zeros(n, bool))
    )


@pytest.mark.parametrize("n", [0, 1, 5000])
@pytest.mark.parametrize("dtype", ["float32", "float64", "int64", "i8,f8,?"])
def test_compression_is_lossless(n, dtype):
    raw_bytes = np.random.default_rng(4).bytes(n * np.dtype(dtype).itemsize)
    assert (
        arrays.decompress(
            arrays.compress(np.frombuffer(raw_bytes, dtype)), dtype
        ).tobytes()
        == raw_bytes
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookups_are_not_replicated_and_only_narrow_fact_rows_are_sorted(
    spark, skewed, no_broadcast, how
):
    users = spark.range(1200).selectExpr("int(id % 1000) AS user_id", "id AS of_user")
    movies = spark.range(5, 20_000).selectExpr("id AS movie_id", "-id AS of_movie")
    expected = skewed.join(users, "user_id", how).join(movies, "movie_id", how)
    joined = joins.grid_join(
        skewed, {"user_id": users, "movie_id": movies}, how, shard_rows=1000
    )
    plan = get_executed_plan(joined)
    assert "_tile" not in plan and plan.count("SortMergeJoin") == 1
    assert plan.index("ShuffledHashJoin") < plan.index("Sort")
    assert to_multiset(joined.select(*expected.columns)) == to_multiset(expected)
    duplicates = joined.withColumn("task", spark_partition_id()).filter(
        "user_id = 1 AND movie_id = 7 AND rating = 3"
    )
    assert duplicates.select("task").distinct().count() >= 3
