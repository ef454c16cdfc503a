"""Tests that physical plans use the join strategies and optimizations required at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from reelwise.jobs import models
from reelwise.operators import evaluation, recommend, split, statistics, titles
from reelwise.operators.joins import lookup_join
from reelwise.sources import tables
from tests.support import to_multiset, get_executed_plan, rows


@pytest.fixture(autouse=True)
def long_plan_texts(configure):
    configure("spark.sql.maxMetadataStringLength", 1000)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and some keys are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 10 != 1, row_id % 5000)
    return spark.range(0, 60_000, 1, 16).select(
        key.alias("key"), when(row_id % 3 != 0, row_id).alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(6000).select(
        (col("id") % 4000).alias("key"), col("id").alias("detail")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, lookup, no_broadcast, how):
    joined = lookup_join(skewed, lookup, "key", how)
    assert "_salt" in get_executed_plan(joined)
    assert to_multiset(joined) == to_multiset(skewed.join(lookup, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(
    skewed, lookup, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    hot_key_rows = (
        lookup_join(skewed, lookup, "key")
        .withColumn("task", spark_partition_id())
        .filter("key = 7")
    )
    partition_sizes = [
        row["count"] for row in hot_key_rows.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) >= 4 and max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_join_recovers_from_shuffle_file_loss(
    spark, skewed, lookup, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    joined = lookup_join(skewed.repartition(5), lookup, "key").rdd
    actual = []
    for partition in range(joined.getNumPartitions()):
        actual += spark.sparkContext.runJob(joined, list, [partition])
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(map(tuple, actual)) == to_multiset(skewed.join(lookup, "key"))


def test_small_lookup_is_broadcast_without_shuffle(skewed, lookup):
    plan = get_executed_plan(lookup_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    movies, ratings = tables.read_all(spark, awkward_dir, "movies", "ratings")
    plan = get_executed_plan(titles.filter_by_genres_and_rating(movies, ratings))
    assert "StringContains(genres,Fantasy)" in plan and "EqualTo(rating,5.0)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_ratings_are_aggregated_before_shuffle_and_join(
    spark, awkward_dir, no_broadcast
):
    movies, ratings = tables.read_all(spark, awkward_dir, "movies", "ratings")
    plan = get_executed_plan(
        statistics.get_top_titles_in_genre(
            movies, statistics.compute_rating_totals(ratings)
        )
    )
    assert re.search(
        r"HashAggregate\(keys=\[movie_id#\d+L\], functions=\[partial_count\(rating",
        plan,
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_movies_per_genre_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        statistics.get_top_movies_per_genre(
            *tables.read_all(spark, awkward_dir, "movies", "ratings")
        )
    )
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan)


def test_evaluation_uses_single_scan_and_codegen(spark, awkward_dir):
    test = split.held_out(tables.read(spark, awkward_dir, "ratings"))
    plan = get_executed_plan(
        evaluation.compute_error_metrics(models.read(spark, awkward_dir), test)
    )
    assert plan.count("/ratings.parquet") == 1
    assert not re.search("Python|Arrow|lambdafunction|hashpartitioning", plan)


def test_recommendation_plans_have_no_cross_join(spark, awkward_dir, no_broadcast):
    model = models.read(spark, awkward_dir)
    inputs = model, *tables.read_all(
        spark, awkward_dir, "movies", "ratings", "new_user_ratings"
    )
    for operator in (
        recommend.top_k_for_user,
        recommend.top_k_for_all_users,
        recommend.top_k_with_fallback,
    ):
        assert not re.search(
            "CartesianProduct|NestedLoop", get_executed_plan(operator(*inputs))
        )


def test_predict_materializes_only_sampled_join_keys(
    spark, data_root, no_broadcast, working_tables
):
    data_dir = f"{data_root}/sf0.01"
    ratings = tables.read(spark, data_dir, "ratings")
    assert "_salt" in get_executed_plan(models.read(spark, data_dir).predict(ratings))
    assert sum(df.count() for df in working_tables) < ratings.count() / 50


def test_join_predictions_distributes_hot_key_across_partitions(spark):
    duplicates = spark.range(0, 2000, 1, 1).selectExpr(
        "1L AS user_id", "2L AS movie_id", "3D AS rating"
    )
    joined = evaluation.join_predictions(
        duplicates, duplicates.withColumnRenamed("rating", "predicted_rating")
    )
    partition_sizes = [n for _, n in rows(joined.groupBy(spark_partition_id()).count())]
    assert (
        sum(partition_sizes) == 2000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
