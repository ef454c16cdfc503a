"""Tests for the CLI commands, using synthetic CSV files."""

import pytest

from reelwise.cli import main
from reelwise.sources import store
from tests.support import rows

MOVIES_CSV = """movieId,title,genres
1,First (1995),Comedy
2,"Long Night, The (2018)",Mystery
3,Third (2016),Fantasy|Mystery
"""


@pytest.fixture
def inputs(spark, tmp_path, out) -> list[str]:
    ratings = [
        f"{user},{movie},{6 - movie},{user}"
        for user in range(1, 31)
        for movie in (1, 2, 3)
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["userId,movieId,rating,timestamp", *ratings, "oops"])
    )
    (tmp_path / "movies.csv").write_text(MOVIES_CSV)
    return [
        "--ratings",
        str(tmp_path / "ratings.csv"),
        "--movies",
        str(tmp_path / "movies.csv"),
        "--output",
        out,
    ]


def test_recommend(spark, inputs, out, capsys):
    options = [
        "--partitions",
        "2",
        "--profile",
        "1:4.5",
        "--rank",
        "2",
        "--iterations",
        "2",
    ]
    assert main(["recommend", *inputs, *options]) == 0
    recommendations = [row[:3] for row in rows(store.read(spark, out))]
    assert recommendations == [(1, 2, "Long Night, The (2018)"), (2, 3, "Third (2016)")]
    stdout = capsys.readouterr().out
    assert (
        'invalid_lines: {"ratings": 1, "movies": 0}' in stdout
        and '"rmse"' in stdout
        and "seconds:" in stdout
    )


def test_baseline(spark, inputs, out):
    assert main(["baseline", *inputs, "--top", "1"]) == 0
    assert rows(store.read(spark, out)) == [(1, "Long Night, The (2018)", 4.0)]


@pytest.mark.parametrize("options", [[], ["--as-they-lie"]])
def test_saved_queries(spark, inputs, out, options):
    assert main(["saved-queries", *inputs, "--format", "csv", *options]) == 0
    assert rows(store.read(spark, f"{out}/query_4")) == [("First (1995)",)]


@pytest.mark.parametrize("options, n_titles", [([], 2), (["--as-they-lie"], 1)])
def test_sql(spark, inputs, out, options, n_titles):
    sql = "SELECT count(DISTINCT title) AS n FROM movies JOIN ratings USING (movie_id) WHERE contains(genres, :genre)"
    assert main(["sql", sql, *inputs, "--set", "genre=Mystery", *options]) == 0
    assert rows(store.read(spark, f"{out}/sql")) == [(n_titles,)]


def test_invalid_lines_fail_only_validate_and_strict_load(inputs, out):
    ratings_path, movies_path = inputs[1], inputs[3]
    assert main(["validate", "movies", movies_path, "--output", out]) == 0
    assert main(["validate", "ratings", ratings_path, "--output", out]) == 1
    assert main(["load", "ratings", ratings_path, "--output", out, "--strict"]) == 1
    assert main(["load", "ratings", ratings_path, "--output", out]) == 0


def test_merge(spark, inputs, out):
    assert main(["merge", "movies", inputs[3], "--output", out]) == 0
    assert store.read(spark, out).count() == 3


def test_crawl(spark, tmp_path, out):
    partition_dir = tmp_path / "landing" / "movies" / "day=2020-01-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text(MOVIES_CSV)
    assert (
        main(
            ["crawl", str(tmp_path / "landing"), "--output", out, "--day", "2020-01-01"]
        )
        == 0
    )
    assert [row[2:] for row in rows(store.read(spark, out, "partitions"))] == [
        (1, 3, "genres,movieid,title", 3)
    ]
    assert rows(spark.sql("SELECT title FROM landing.movies WHERE movieid = 2")) == [
        ("Long Night, The (2018)",)
    ]


def test_release(spark, inputs, empty_dir, out):
    assert (
        main(["release", inputs[1], "--first-model", empty_dir, "--output", out]) == 0
    )
    decision = store.read(spark, f"{out}/live").first()
    assert (
        decision.n_train + decision.n_holdout,
        decision.n_compared,
        decision.promoted,
    ) == (90, 0, False)


def test_failed_steps_return_nonzero_exit_code(spark, out):
    assert (
        main(
            [
                "run-all",
                "--ratings",
                f"{out}/none",
                "--movies",
                f"{out}/none",
                "--output",
                out,
            ]
        )
        == 1
    )


@pytest.mark.parametrize("name", ["titles_by_year", "rating_counts"])
def test_plan(spark, awkward_dir, out, name):
    assert main(["plan", name, "--data", awkward_dir, "--output", out]) == 0
    assert store.read(spark, out).count() > 0
