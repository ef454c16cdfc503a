"""Tests for the recommender, baseline and query jobs and their shared entry point."""

import glob
import operator
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reelwise.jobs import run_all, saved_queries
from reelwise.plans import raw_files
from reelwise.sources import catalog, store, tables
from tests.support import to_multiset, connect, rows, table


@pytest.fixture
def paths(awkward_dir) -> tuple[str, str]:
    return tables.path(awkward_dir, "rating_lines"), tables.path(
        awkward_dir, "movie_lines"
    )


def invalid_lines(data_dir: str) -> dict[str, int]:
    connection = connect(data_dir)
    inputs = {
        "ratings": ("rating_lines", raw_files.LOAD_RATINGS_CSV_SQL),
        "movies": ("movie_lines", raw_files.LOAD_MOVIES_CSV_SQL),
    }
    return {
        name: len(connection.sql(f"FROM {raw_table} WHERE line_no > 1"))
        - len(connection.sql(valid_rows_sql))
        for name, (raw_table, valid_rows_sql) in inputs.items()
    }


def test_query_job_rerun_replaces_results_without_rewriting_tables(spark, paths, out):
    saved_queries.run(spark, *paths, out)
    results = to_multiset(saved_queries.read_results(spark, out))
    table_files = [
        spark.table(f"users.{name}").inputFiles()
        for name in ("movies_table", "ratings_table")
    ]

    saved_queries.run(spark, *paths, out, file_format="csv")
    assert to_multiset(saved_queries.read_results(spark, out)) == results
    assert (
        store.require_latest_version(spark, f"{out}/query_1")
        .location()
        .endswith(".csv")
    )
    assert [
        spark.table(f"users.{name}").inputFiles()
        for name in ("movies_table", "ratings_table")
    ] == table_files


def test_sort_order_is_preserved_across_part_files(spark, paths, out, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    version = saved_queries.run_query(
        "query_7",
        saved_queries.stage_and_register_inputs(spark, *paths, out),
        f"{out}/query_7",
    )
    part_files = sorted(glob.glob(f"{version.location()}/part-*"))
    pairs = [
        (row["title"], row["rating"])
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(part_files) > 1
    assert pairs == sorted(pairs, key=lambda pair: (-pair[1], pair[0] is None, pair[0]))


def test_unreadable_input_marks_all_steps_failed_without_raising(spark, out):
    log = (
        run_all.run(spark, f"{out}/no-ratings", f"{out}/no-movies", out)
        .read()
        .collect()
    )
    assert [(row.status, row.n_rows) for row in log] == [("failed", None)] * 9


def test_parameter_binding_prevents_sql_injection(spark, out):
    payload = "x') OR true --"
    movies = table(spark, "movies", [(1, "Plain", "Drama"), (2, "Odd", payload)])
    sql = "SELECT title FROM movies_table WHERE contains(genres, :genre)"
    version = saved_queries.run_sql(
        movies, table(spark, "ratings", []), sql, out, {"genre": payload}
    )
    assert rows(version.read()) == [("Odd",)]


def test_run_sql_renames_duplicate_columns(spark, out):
    movies = table(spark, "movies", [(1, "One", "Drama")])
    ratings = table(spark, "ratings", [(7, 1, 4.0, 9)])
    sql = "SELECT *, 5 AS movie_id_2, 6 AS TITLE FROM movies_table M JOIN ratings_table R ON M.movie_id = R.movie_id"
    result = saved_queries.run_sql(movies, ratings, sql, out).read()
    assert (
        result.columns
        == "movie_id title genres user_id movie_id_3 rating rated_at movie_id_2 TITLE_2".split()
    )
    assert rows(result) == [(1, "One", "Drama", 7, 1, 4.0, 9, 5, 6)]


def test_recommender_and_baseline_do_not_depend_on_sql_catalog(spark, paths, out):
    catalog.create_database(spark)
    catalog.drop_table(spark, "users.ratings_table")
    spark.range(1).write.saveAsTable("users.ratings_table")
    try:
        log = run_all.run(spark, *paths, out).read().collect()
    finally:
        spark.sql("DROP TABLE users.ratings_table")
    assert [row.status for row in log] == ["ok"] * 2 + ["failed"] * 7


@pytest.fixture
def csv_folders(tmp_path) -> tuple[str, str]:
    csv_lines = {
        "ratings": [
            "head",
            *(
                f"{user},{movie},{6 - movie}"
                for user in range(1, 9)
                for movie in (1, 2)
            ),
            "9,2,",
        ],
        "movies": ["head", "1,First (2018),Mystery", '2,"Night, The (2018)",Mystery'],
    }
    for name, lines in csv_lines.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text("\n".join(lines))
    return str(tmp_path / "ratings"), str(tmp_path / "movies")


def test_in_place_queries_pick_up_new_files_and_report_failures(
    spark, csv_folders, out, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setitem(
            saved_queries.QUERIES,
            "query_2",
            lambda movies, _: movies.selectExpr("lost"),
        )
        assert saved_queries.run_in_place(spark, *csv_folders, out).notes["failed"] == [
            "query_2"
        ]
    assert rows(store.read(spark, f"{out}/query_7")) == [
        ("First (2018)", 5.0),
        ('"Night', 4.0),
        ('"Night', None),
    ]
    with pytest.raises(saved_queries.FailedQueriesError, match="query_2: .*lost"):
        saved_queries.read_results(spark, out)

    Path(csv_folders[1], "b.csv").write_text("head\n,Late,Mystery")
    saved_queries.run_in_place(spark, *csv_folders, out)
    assert sorted(rows(store.read(spark, f"{out}/query_1"))) == [
        ("First (2018)",),
        ("Late",),
    ]
    assert not Path(out, "tables").exists()
