"""Tests for licence scanning against brute-force scoring of every line range and template."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from reelwise.llm import licences, queries
from reelwise.llm.licence_templates import TEMPLATES, TEXTS
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def scan_texts(spark, texts, *args) -> list[list[tuple]]:
    result_df = licences.scan(make_texts_df(spark, enumerate(texts)), *args).orderBy(
        "doc_id"
    )
    return [[tuple(match) for match in row.matches] for row in result_df.collect()]


def test_identifies_every_template_embedded_in_text(spark):
    actual = scan_texts(
        spark,
        [
            f"{generate_text(1, 30)}\n{template}\n{generate_text(2, 30)}"
            for _, template in TEMPLATES
        ],
    )
    assert actual == [
        [(licence, 1.0, 2, 2 + template.count("\n"))] for licence, template in TEMPLATES
    ]


def test_matching_tolerates_layout_case_spelling_and_small_edits(spark):
    words = (
        TEXTS["MIT"]
        .upper()
        .replace("SUBLICENSE", "sublicence")
        .replace("THE AUTHORS", "Ann Example")
        .split()
    )
    comment = "\n".join(
        " * " + " ".join(words[i : i + 7]) for i in range(0, len(words), 7)
    )
    text = f"/* Some owner. All rights reserved.\n{comment}\n */\nint main() {{}}"
    [[(licence, dice, *line_range), notice]] = scan_texts(spark, [text])
    assert (licence, line_range) == (
        "MIT",
        [2, 2 + comment.count("\n")],
    ) and 0.95 < dice < 1
    assert notice == ("LicenseRef-All-Rights-Reserved", 1.0, 1, 1)


def test_licence_mentions_and_short_excerpts_do_not_match(spark):
    texts = [
        "We asked whether it was released under the MIT License or not at all.",
        TEXTS["MIT"][:400],
        "MIT",
    ]
    assert scan_texts(spark, texts) == [[], [], []]


def test_size_pruning_causes_no_false_negatives(spark):
    rng = random.Random(0)
    templates = [(f"L{n}", generate_text(n, n)) for n in (3, 6, 12, 25, 40)]
    texts = []
    for n in range(300):
        words = [
            word for word in rng.choice(templates)[1].split() if rng.random() > 0.05
        ]
        words = [
            *generate_text(1000 + n, rng.randrange(5)).split(),
            *words,
            *generate_text(2000 + n, rng.randrange(5)).split(),
        ]
        texts.append("".join(word + rng.choice("   \n") for word in words))

    def find_expected_licences(text: str) -> set[str]:
        lines = text.split("\n")
        passage_bigrams = [
            bigrams(" ".join(lines[start:stop]))
            for start, stop in combinations(range(len(lines) + 1), 2)
        ]
        template_bigrams = {
            licence: bigrams(template) for licence, template in templates
        }
        return {
            name
            for name, t in template_bigrams.items()
            for p in passage_bigrams
            if 200 * len(p & t) >= 80 * (len(p) + len(t))
        }

    expected = list(map(find_expected_licences, texts))
    assert [
        {match[0] for match in matches}
        for matches in scan_texts(spark, texts, templates)
    ] == expected
    assert 50 < expected.count(set()) < 250


def test_breaks_ties_by_name_and_reports_every_occurrence(spark):
    templates = [("B", "free for all"), ("A", "free for all")]
    actual = scan_texts(spark, ["Free for all!\nother words\nfree, for all"], templates)
    assert actual == [[("A", 1.0, 1, 1), ("A", 1.0, 3, 3)]]


def test_match_overlapping_a_better_match_is_truncated(spark):
    prefix = generate_text(1, 20)
    shared = generate_text(2, 4)
    suffix = generate_text(3, 40)
    templates = [("A", f"{prefix} {shared}"), ("B", f"{shared} {suffix}")]
    assert scan_texts(spark, [f"{prefix}\n{shared}\n{suffix}"], templates) == [
        [("B", 1.0, 2, 3), ("A", 2 * 19 / 42, 1, 1)]
    ]


def test_finds_all_licences_in_file_with_one_word_per_line(spark):
    names = ["BSD-3-Clause", "MIT", "BSD-2-Clause", "Apache-2.0"] * 20
    [matches] = scan_texts(
        spark, ["\n".join(word for name in names for word in TEXTS[name].split())]
    )
    assert [match[:2] for match in sorted(matches, key=lambda match: match[2])] == [
        (name, 1.0) for name in names
    ]


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    input_rows = [
        *make_edge_case_rows(),
        (200, f"{generate_text(3, 100_000)}. Licensed under CC BY-SA 4.0"),
    ]
    result_df = licences.scan(
        with_conflicting_columns(make_texts_df(spark, input_rows))
    ).select("doc_id", "licence")
    assert to_multiset(result_df) == Counter(
        (doc_id, "CC-BY-SA-4.0" if doc_id == 200 else None) for doc_id, _ in input_rows
    )


def test_finds_all_corpus_notices_without_a_shuffle(spark, corpus_dir):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
    }
    phrases |= {
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            row["doc_id"],
            " ".join(
                licence for licence, phrase in phrases.items() if phrase in row["text"]
            ),
        )
        for row in read(corpus_dir, "documents")
    ]
    result_df = queries.scan_licences(spark, corpus_dir)
    assert to_multiset(result_df.select("doc_id", "all_licences")) == Counter(
        expected
    ) and any(all_licences for _, all_licences in expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_texts(spark, [], [("X", "free")])
