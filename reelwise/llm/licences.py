"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

A passage P matches a template T if 2 |P & T| / (|P| + |T|) is at least the threshold t. This requires |P| to be between
|T| t / (2 - t) and |T| (2 - t) / t, and the number of shared bigrams to reach the lower bound. Built-in Spark functions
prefilter whole documents on the lower bound, which leaves most with no candidate template. Only the remaining texts
are sent to Python, which scores the spans of sentences and lines whose size is within the bounds. Time and memory are
linear in the text length, and no shuffle is needed.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from reelwise.llm import batches, frames
from reelwise.llm.frames import bind
from reelwise.llm.licence_templates import TEMPLATES
from reelwise.sources import tables

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"[.!?]\s"

_MATCHES_TYPE = (
    "array<struct<licence: string, dice: double, first_line: int, last_line: int>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "dice": pa.float64(),
            "first_line": pa.int32(),
            "last_line": pa.int32(),
        }
    )
)


class _Template(NamedTuple):
    licence: str
    bigrams: frozenset[str]
    least: int
    most: int


class _Match(NamedTuple):
    """A span of sentences that matches a template. Ascending sort order puts the best match first."""

    cost: int
    licence: str
    first: int
    minus_last: int
    dice: float


def scan(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold_pct: int = 80,
) -> DataFrame:
    """Match each (doc_id, text) row against (licence, wording) templates and return (doc_id, licence, dice, matches).

    ``matches`` lists (licence, dice, first_line, last_line) for passages with a Dice coefficient of at least
    ``threshold_pct`` percent, best first. Where passages overlap, only the best is kept. Passages are ranked by shared
    bigrams minus differing bigrams, so a full licence outranks a notice within it. Ties are broken by licence name,
    then by earliest start and longest span. ``licence`` and ``dice`` come from the best match, or are null if there
    is none.

    Matching ignores case, punctuation, comment markers, line breaks and the "licence"/"license" spelling. Texts are
    never truncated, and null or empty texts have no matches. Every input row produces one output row, including
    duplicate rows and rows with a duplicate or null doc_id. Empty input gives an empty result, and other columns are
    ignored.
    """
    prepared = _prepare_templates(documents.sparkSession, templates, threshold_pct)

    def match_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            matches = [
                (
                    _find_matches(
                        row["lines"],
                        [prepared[i] for i in row["templates"]],
                        threshold_pct,
                    )
                    if row
                    else []
                )
                for row in (scalar.as_py() for scalar in batch["suspect"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(matches, _MATCHES_ARROW_TYPE),
                }
            )

    lines = transform(
        split("text", "\n"),
        lambda line: transform(split(line, _SENTENCE_END_PATTERN), _words),
    )
    candidate = bind(
        _candidate_templates(_bigrams(_words(frames.text_or_empty())), prepared),
        lambda indices: when(
            size(indices) > 0, struct(indices.alias("templates"), lines.alias("lines"))
        ),
    )
    prefiltered_df = documents.select(
        col("doc_id").cast("long"), candidate.alias("suspect")
    )
    best_match = get("matches", 0)
    return prefiltered_df.mapInArrow(
        match_batches, f"doc_id long, matches {_MATCHES_TYPE}"
    ).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), lit("licenc"), lit("licens")), lit(_WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    def join_adjacent(tokens: Column) -> Column:
        return transform(
            F.slice(tokens, 2, size(tokens)),
            lambda word, i: concat(tokens[i], lit(" "), word),
        )

    return bind(words, join_adjacent)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold_pct: int
) -> list[_Template]:
    """Normalise the templates the same way as the documents and compute size bounds for a matching passage."""
    templates_df = tables.create_local_df(
        spark, templates, "licence string, wording string"
    )
    rows = templates_df.select(
        "licence", array_distinct(_bigrams(_words(col("wording"))))
    ).collect()
    if not rows or not all(bigrams for _, bigrams in rows):
        raise ValueError("There must be templates, each of at least two words")
    ratio = Fraction(threshold_pct, 200 - threshold_pct)
    return [
        _Template(
            licence,
            frozenset(bigrams),
            math.ceil(len(bigrams) * ratio),
            math.floor(len(bigrams) / ratio),
        )
        for licence, bigrams in rows
    ]


def _candidate_templates(bigrams: Column, templates: Sequence[_Template]) -> Column:
    """Return the indices of the templates that share enough bigrams with the text to allow a match."""

    def to_array_literal(values: frozenset[str]) -> Column:
        return split(lit(",".join(sorted(values))), ",")

    def select_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: _Template) -> Column:
            shared = array_intersect(to_array_literal(template.bigrams), known_bigrams)
            return (size(known_bigrams) >= template.least) & (
                size(shared) >= template.least
            )

        return array_compact(
            array(
                *(
                    when(has_min_overlap(template), i)
                    for i, template in enumerate(templates)
                )
            )
        )

    return bind(
        array_intersect(
            bigrams,
            to_array_literal(frozenset().union(*(t.bigrams for t in templates))),
        ),
        select_candidates,
    )


def _find_matches(
    lines: list[list[list[str]]], templates: list[_Template], threshold_pct: int
) -> list[dict]:
    """Greedily select the best non-overlapping matches from a text tokenised into lines, sentences and words.

    The heap holds only the best match for each start sentence. If a better match has already covered its end, it is
    replaced by the best match within the uncovered prefix.
    """
    sentences, line_numbers = zip(
        *(
            (words, i)
            for i, line in enumerate(lines, start=1)
            for words in line
            if words
        )
    )
    scorer = _PassageScorer(sentences, templates, threshold_pct)
    heap = sorted(
        filter(
            None, (scorer.best(first, len(sentences)) for first in scorer.openings())
        )
    )
    matches = []
    is_covered = np.zeros(len(sentences), bool)
    while heap:
        _, licence, first, minus_last, dice = heapq.heappop(heap)
        last = -minus_last
        span = is_covered[first : last + 1]
        if not span.any():
            span[:] = True
            matches.append(
                {
                    "licence": licence,
                    "dice": dice,
                    "first_line": line_numbers[first],
                    "last_line": line_numbers[last],
                }
            )
        elif not span[0] and (
            shorter_match := scorer.best(first, first + span.argmax())
        ):
            heapq.heappush(heap, shorter_match)
    return matches


class _PassageScorer:
    """Scores all passages starting at a given sentence at once, using cumulative sums over the text's bigrams."""

    def __init__(
        self,
        sentences: Sequence[list[str]],
        templates: list[_Template],
        threshold_pct: int,
    ):
        self._percent = threshold_pct
        self._names, self._name_ranks = np.unique(
            [template.licence for template in templates], return_inverse=True
        )
        self._sizes, self._most = np.array(
            [(len(template.bigrams), template.most) for template in templates]
        ).T
        self._starts = batches.lengths_to_offsets([len(words) for words in sentences])

        bigrams = list(map(" ".join, pairwise(chain.from_iterable(sentences))))
        vocab = (
            frozenset()
            .union(*(template.bigrams for template in templates))
            .intersection(bigrams)
        )
        # Code 0 is reserved for bigrams that appear in no template.
        bigram_to_code = {bigram: code for code, bigram in enumerate(vocab, start=1)}
        self._codes = np.array(
            [bigram_to_code.get(bigram, 0) for bigram in bigrams], int
        )
        self._holds = np.array(
            [
                [False, *(bigram in template.bigrams for bigram in vocab)]
                for template in templates
            ]
        )
        # A bigram is new to a passage if its previous occurrence is before the passage's start.
        self._last_stood = np.empty(len(bigrams), int)
        last_seen = {}
        for i, bigram in enumerate(bigrams):
            self._last_stood[i], last_seen[bigram] = last_seen.get(bigram, -1), i

    def openings(self) -> list[int]:
        """Return the indices of sentences in which a template bigram starts. No other start can improve a match."""
        return np.unique(
            np.searchsorted(self._starts, np.flatnonzero(self._codes), "right") - 1
        ).tolist()

    def best(self, first: int, stop: int) -> _Match | None:
        """Return the best match that starts at sentence ``first`` (one of ``openings``) and ends before ``stop``."""
        start = self._starts[first]
        candidates = np.flatnonzero(
            self._holds[:, self._codes[start : self._starts[first + 1]]].any(axis=1)
        )
        max_size = self._most[candidates].max()
        # Cap the sentence count: a longer span can only stay within the size bound by repeating bigrams.
        ends = self._starts[first + 1 : min(stop, first + max_size + 1) + 1] - 1
        first_seen = start + np.flatnonzero(self._last_stood[start : ends[-1]] < start)
        sizes = np.searchsorted(first_seen, ends)
        sizes = sizes[sizes <= max_size]

        n_shared = self._holds[
            candidates[:, None], np.append(0, self._codes[first_seen[:max_size]])
        ].cumsum(axis=1)[:, sizes]
        totals = sizes + self._sizes[candidates, None]
        is_within_limit = np.arange(len(sizes)) <= self._most[candidates, None]
        rows, lengths = np.nonzero(
            is_within_limit & (200 * n_shared >= self._percent * totals)
        )
        if not len(rows):
            return None
        n_shared = n_shared[rows, lengths]
        totals = totals[rows, lengths]
        sort_keys = (
            totals - 3 * n_shared,
            self._name_ranks[candidates[rows]],
            -first - lengths,
            2 * n_shared / totals,
        )
        best_idx = np.lexsort(sort_keys[::-1])[0]
        cost, name_idx, minus_last, dice = (key[best_idx].item() for key in sort_keys)
        return _Match(cost, str(self._names[name_idx]), first, minus_last, dice)
