"""Tests for URL rules, and for trust propagation against a matrix-based reference. All hosts are fictitious."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelwise.llm import queries, query_sql, url_filter
from reelwise.llm.url_filter import ALLOW, BLOCK, PropagationSettings, Rule
from reelwise.sources import tables
from reelwise.sources.workspace import ScratchTables
from tests.llm.support import (
    assert_leading_columns_match_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, rows


def make_pages_df(spark, page_rows):
    return with_conflicting_columns(
        tables.create_local_df(
            spark, page_rows, "page_id long, url string, html string"
        )
    )


def make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "HTTP://A.ÉXAMPLE.Org/ES/?q=/es/": ("a.Éxample.org", "/ES/", "org/", ALLOW),
        "https://m.example.org/es/x#y": (
            "m.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", BLOCK),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        "http://a.com?/de/": ("a.com", "", None, ALLOW),
        "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", ALLOW),
        "http://big-casino.com/en/": ("big-casino.com", "/en/", None, BLOCK),
        "http://roads.com/"
        + "x" * 100_000: ("roads.com", "/" + "x" * 100_000, None, ALLOW),
    }
    pages_df = make_pages_df(
        spark, [(page_id, url, None) for page_id in (None, 1, 1) for url in cases]
    )
    result_df = url_filter.evaluate_urls(
        pages_df, queries.URL_RULES, queries.BLOCKED_HOST_WORDS
    ).drop("trust", "distrust")
    assert to_multiset(result_df) == Counter(
        (page_id, *expected) for page_id in (None, 1, 1) for expected in cases.values()
    )


def test_extracts_only_external_links_without_nofollow(spark):
    html = """<A class=x HREF='HTTP://One.test?a'> <a href=//two.test> <a href="/own"> <a href="http://own.test/">
        <a rel="nofollow" href="http://paid.test"> <a data-href="http://no.test"> <img src="http://image.test">"""
    long_html = generate_text(1, 90_000) + make_links_html("one.test", "end.test")
    pages = [(1, "http://own.test/", html), (2, "http://own.test/", long_html)]
    links_df = url_filter.extract_host_links(
        make_pages_df(spark, [*pages, (3, None, html), (4, "http://x.test", "")])
    )
    assert sorted(rows(links_df)) == [
        ("own.test", f"{name}.test") for name in ("end", "one", "two")
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    html_by_host = {
        "portal.good": make_links_html("news.test"),
        "news.test": make_links_html("casino.test"),
        "farm.test": make_links_html("casino.test"),
        "feeder.test": make_links_html("farm.test"),
        "casino.test": make_links_html("victim.test"),
        "fan.test": make_links_html("uncrawled.bad"),
        "victim.test": "",
        "island.test": None,
    }
    pages_df = make_pages_df(
        spark,
        [
            (n, f"http://{host}/", html)
            for n, (host, html) in enumerate(html_by_host.items())
        ],
    )
    result_df = url_filter.evaluate_urls(
        pages_df, [Rule(ALLOW, "good"), Rule(BLOCK, "bad")], ["casino"]
    )
    assert {row.host for row in result_df.collect() if row.verdict == BLOCK} == {
        f"{name}.test" for name in ("casino", "farm", "feeder", "fan")
    }


def test_scores_match_personalised_page_rank_on_graph_with_hub(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(url_filter, "PART_LINKS", 4)
    rng, n_hosts = random.Random(0), 40
    links = {
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(120)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[*zip(*links)] = 1

    def compute_page_rank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition = 0.85 * matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        return 0.15 * sum(
            np.linalg.matrix_power(transition, power)[seeds].sum(axis=0)
            for power in range(7)
        )

    seeds_df = tables.create_local_df(
        spark,
        [(1, True), (2, True), (2, True), (0, False)],
        "host int, is_trusted boolean",
    )
    edges_df = tables.create_local_df(spark, links, "host int, target int")
    actual = np.zeros((2, n_hosts))
    for host, *scores in rows(
        url_filter.propagate_trust(
            edges_df, seeds_df, PropagationSettings(most_steps=6, tolerance=0)
        )
    ):
        actual[:, host] = scores
    assert actual == pytest.approx(
        np.array(
            [compute_page_rank(adjacency, [1, 2]), compute_page_rank(adjacency.T, [0])]
        ),
        abs=1e-9,
    )


def test_propagation_iteration_does_not_shuffle_graph(spark, no_broadcast, monkeypatch):
    plans = []
    original_materialize = ScratchTables.materialize

    def record_plan(scratch, df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(scratch, df, name)

    monkeypatch.setattr(ScratchTables, "materialize", record_plan)
    seeds_df = tables.create_local_df(
        spark, [("a", True)], "host string, is_trusted boolean"
    )
    url_filter.propagate_trust(
        tables.create_local_df(spark, [("a", "b")], "host string, target string"),
        seeds_df,
    )
    plan_above_scan, cache_scan, _ = plans[-1].partition("InMemoryTableScan")
    assert cache_scan and "Exchange" not in plan_above_scan.rpartition("Join")[2]


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule(BLOCK, "a.b", "/"), Rule(ALLOW, "b", "/xy")]
    result_df = url_filter.evaluate_urls(
        make_pages_df(spark, [(1, "http://a.b/xy", None)]), rules
    )
    assert rows(result_df.select("rule", "verdict")) == [("a.b/", BLOCK)]


def test_url_rules_match_sql_without_python_udfs(spark, corpus_dir):
    result_df = queries.filter_urls(spark, corpus_dir)
    assert_leading_columns_match_sql(
        result_df, query_sql.FITTING_URL_RULES_SQL, corpus_dir
    )
    expected = {(rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES} | {
        (None, ALLOW),
        (None, BLOCK),
    }
    assert set(rows(result_df.select("rule", "verdict"))) == expected
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
