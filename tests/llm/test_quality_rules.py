"""Tests for the quality rules against a pure-Python reference."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from reelwise.llm import quality_rules, queries, query_sql
from tests.llm.support import (
    assert_leading_columns_match_sql,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*"abc<#é", " ", " ", "\n", "\r\n"], k=rng.randrange(300)))
        for _ in range(300)
    ]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x " * 100_000,
        generate_text(5, 49),
        generate_text(6, 50),
    ]
    texts += [
        f"{generate_text(7, 25)} {generate_text(8, n_words)} {generate_text(7, 25)}"
        for n_words in (49, 50)
    ]
    input_rows = [*make_edge_case_rows(), *enumerate(texts, start=1000)]
    result_df = quality_rules.evaluate_documents(
        with_conflicting_columns(
            make_documents_df(spark, [(*row, None) for row in input_rows])
        )
    )
    assert to_multiset(result_df.select(result_df.columns[:7])) == Counter(
        (doc_id, *measures(text)) for doc_id, text in input_rows
    )


def test_removes_boilerplate_lines_per_host(spark, no_broadcast):
    boilerplate = generate_text(0, 45)
    input_rows = [
        (n, f"Page {n}  OF 9\n{generate_text(n, 60)}\n\n page 0 of 12 ", "busy")
        for n in range(1, 7)
    ]
    input_rows += [
        (n, f"Page {n} of 9\n{generate_text(n, 60)}", "at the limit")
        for n in range(11, 16)
    ]
    input_rows += [
        (n, f"{boilerplate}\n{generate_text(n, n)}", None) for n in range(21, 27)
    ]
    input_rows += [
        (n, f"{generate_text(30, 30)}\n{generate_text(31, 30)}", "copied")
        for n in [*range(31, 50), 49]
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, input_rows)
    ).withColumn("n_chars", lit(-1))

    results_by_id = {
        row.doc_id: row
        for row in quality_rules.evaluate_documents(documents_df).collect()
    }
    assert {
        doc_id: row.removed_lines
        for doc_id, row in results_by_id.items()
        if row.removed_lines
    } == {
        **dict.fromkeys(range(1, 7), [1, 4]),
        **dict.fromkeys(range(21, 27), [1]),
    }
    assert (results_by_id[1].n_removed_words, results_by_id[21].n_removed_words) == (
        8,
        45,
    )
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {
        21,
        22,
        23,
        24,
    }

    cleaned_df = quality_rules.clean_documents(documents_df)
    changed_texts = {n: f"{generate_text(n, 60)}\n" for n in range(1, 7)} | {
        n: generate_text(n, n) for n in (25, 26)
    }
    assert cleaned_df.dtypes == documents_df.dtypes
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_chars", "kept")
    ) == Counter(
        (
            doc_id,
            changed_texts.get(doc_id, text),
            len(changed_texts[doc_id]) if doc_id in changed_texts else -1,
            "own kept",
        )
        for doc_id, text, _ in input_rows
        if results_by_id[doc_id].kept
    )


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    input_rows = [
        (
            n,
            f"{'often' if n < 9 else 'seldom' if n < 17 else ''}\n{generate_text(n, 60)}",
            "big",
        )
        for n in range(100)
    ]
    input_rows += [
        (n, f"{'seldom' if n < 103 else ''}\n{generate_text(n, 60)}", "small")
        for n in range(100, 110)
    ]
    result_df = quality_rules.evaluate_documents(
        make_documents_df(spark, input_rows),
        quality_rules.QualityThresholds(line_share=0.2, line_documents=(1, 8)),
    )
    assert sorted(row.doc_id for row in result_df.collect() if row.removed_lines) == [
        *range(9),
        100,
        101,
        102,
    ]


def test_corpus_metrics_match_sql_without_python_udfs(spark, corpus_dir):
    result_df = queries.apply_quality_rules(spark, corpus_dir)
    assert_leading_columns_match_sql(result_df, query_sql.TEXT_MEASURES_SQL, corpus_dir)
    outcome_counts = to_multiset(result_df.select("base_failed", "kept"))
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, True] > 100 * outcome_counts[False, False]
    )
    metrics_df = quality_rules._compute_text_metrics(
        queries.read(spark, corpus_dir, "documents"), "source"
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(result_df) + get_executed_plan(metrics_df),
    )
