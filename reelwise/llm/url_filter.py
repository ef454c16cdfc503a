"""URL filtering based on rules and the host link graph, using only built-in Spark functions.

Trust propagates from trusted hosts along outbound links via personalised PageRank (Gyöngyi et al., 2004). Distrust
propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006). Every seed has the same
initial score, so the threshold is independent of graph size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelwise.llm import frames
from reelwise.sources.workspace import ScratchTables, materialize

ALLOW, BLOCK = "allow", "block"

# Approximate number of a single host's links processed per task.
PART_LINKS = 256

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\s(?![^<>]*\bnofollow\b)(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""


class Rule(NamedTuple):
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation settings, and the distrust threshold at which a host is blocked unless its trust is higher.

    A host retains 1 - ``damping`` of its incoming score and propagates the rest. With the defaults, a seed scores at
    least 0.15, and each of ten hosts linking to a blocked seed scores 0.013. Propagation stops after ``most_steps``
    iterations, or when no host receives more than ``tolerance``.
    """

    damping: float = 0.85
    most_steps: int = 20
    tolerance: float = 1e-4
    threshold: float = 0.01


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(regexp_extract(frames.text_or_empty(url), _URL, 1))


def extract_path(url: Column | str) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return regexp_extract(frames.text_or_empty(url), _URL, 2)


def is_in_domain(host: Column, domain: str) -> Column:
    """Check whether a host is the given domain or one of its subdomains."""
    return (host == domain) | host.endswith(f".{domain}")


def host_contains_any_word(host: Column, words: Sequence[str]) -> Column:
    """Check whether the hostname contains any of ``words`` as a whole word."""
    return host.rlike(
        rf"(?<![a-z])(?:{'|'.join(map(re.escape, words)) or '(?!)'})(?![a-z])"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host (host, target) links from (url, html) rows, excluding ``nofollow`` links."""
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINKED_HOST), 1), _ascii_lower)
    )
    links = pages.select(
        extract_host("url").alias("host"), explode(targets).alias("target")
    )
    return links.filter((col("host") != "") & (col("host") != col("target"))).distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return (host, trust, distrust) for every host reachable from a seed.

    ``links`` holds distinct (host, target) rows and ``seeds`` holds (host, is_trusted) rows. Both scores propagate in
    the same iterations, over a graph with a forward and a reverse edge per link. The graph is partitioned once, with
    the edges of high-degree hosts split into buckets, so each iteration shuffles only scores. The scores are
    materialized to shared storage after every iteration.
    """
    spark = links.sparkSession
    graph_tables = ScratchTables(spark)
    state_tables = ScratchTables(spark, keep=1)
    forward_edges = links.select(
        _node("host", lit(True)).alias("node"), _node("target", lit(True)).alias("next")
    )
    edges = forward_edges.union(
        links.select(_node("target", lit(False)), _node("host", lit(False)))
    )
    degrees = graph_tables.materialize(
        edges.groupBy("node").agg(count("*").alias("degree")), "degrees"
    )
    n_buckets = ceil(col("degree") / PART_LINKS)
    bucketed_edges = edges.join(degrees, "node").select(
        "node", pmod(xxhash64("next"), n_buckets).alias("part"), "next"
    )
    partitioned_edges = (
        graph_tables.materialize(bucketed_edges, "edges")
        .repartition("node", "part")
        .sortWithinPartitions("node", "part")
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        contribution = settings.damping * col("fresh") / col("degree")
        bucket_ids = explode(sequence(lit(0).cast("long"), n_buckets - 1))
        active_nodes = (
            state.filter(col("fresh") > 0)
            .join(degrees, "node")
            .withColumn("part", bucket_ids)
        )
        messages = partitioned_edges.join(active_nodes, ["node", "part"]).select(
            "next", contribution, contribution
        )
        combined = state.withColumn("fresh", lit(0.0)).union(messages)
        return combined.groupBy("node").agg(
            F.sum("fresh").alias("fresh"), F.sum("total").alias("total")
        )

    seed_nodes = seeds.select(_node("host", col("is_trusted")).alias("node")).distinct()
    state = state_tables.materialize(
        seed_nodes.withColumns({"fresh": lit(1.0), "total": lit(1.0)}), "scores"
    )
    partitioned_edges.persist()
    try:
        for _ in range(settings.most_steps):
            state = state_tables.materialize(run_iteration(state), "scores")
            if state.filter(col("fresh") > settings.tolerance).isEmpty():
                break
    finally:
        partitioned_edges.unpersist()
        graph_tables.clear()

    def aggregate_score(condition: Column) -> Column:
        # Round away floating-point differences caused by summation order.
        return F.round(
            (1 - settings.damping) * F.sum(when(condition, col("total")).otherwise(0)),
            10,
        )

    is_trusted = col("node.is_trusted")
    return state.groupBy("node.host").agg(
        aggregate_score(is_trusted).alias("trust"),
        aggregate_score(~is_trusted).alias("distrust"),
    )


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust) for each (page_id, url, html) row.

    The longest matching rule takes precedence, with ties going to the first listed. A URL that matches no rule is
    blocked if its host's distrust is at least as high as both the threshold and its trust. Seeds are drawn from page
    hosts and link targets: a host is a blocked seed if its name contains one of ``blocked_words``, and otherwise takes
    the verdict of a matching host-wide rule, if any.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null or empty html yields no links,
    and long html is scanned in full. Duplicate rows and rows with a duplicate or null page_id are all preserved, while
    duplicate links count once. Empty input returns an empty result, and extra columns are ignored.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host = col("host")
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    links = materialize(extract_host_links(pages), "links")
    host_verdict = _longest_matching_rule(rules, host, lit("/"))["verdict"]
    is_trusted = when(host_contains_any_word(host, blocked_words), False).otherwise(
        host_verdict == ALLOW
    )
    seeds = (
        urls.select("host")
        .union(links.select("target"))
        .withColumn("is_trusted", is_trusted)
        .dropna()
    )

    scores = propagate_trust(links, seeds, settings)
    scored_urls = frames.skew_join(urls, scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = col("distrust") >= greatest("trust", lit(settings.threshold))
    rule = _longest_matching_rule(rules, host, col("path"))
    verdict = coalesce(rule["verdict"], when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_urls.select(
        *urls.columns,
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def _node(host_column: str, is_trusted: Column) -> Column:
    """Build the node key of a host in either the trust or the distrust graph."""
    return struct(col(host_column).alias("host"), is_trusted.alias("is_trusted"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the (name, verdict) struct of the longest matching rule, or null if none matches."""
    matches = (
        when(
            is_in_domain(host, rule.host) & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
