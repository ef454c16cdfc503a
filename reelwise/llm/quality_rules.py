"""Rules that reject short, repetitive and boilerplate documents, in built-in functions only.

The base rules look at one text. The boilerplate rule looks across a host: a line that too many of its documents
share is removed, and a document that is left with too little is rejected. Only hashes of lines are shuffled for that.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelwise.llm import frames
from reelwise.llm.frames import bind
from reelwise.sources.workspace import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """When a document fails, and when a line is boilerplate."""

    least_words: int = 50
    most_repeated_percent: int = 50
    # A line may stand in this share of its host's documents: at least in the first number, at most in the second.
    line_share: float = 0.005
    line_documents: tuple[int, int] = (5, 1000)
    # A document that loses lines is depleted unless this many of its words remain, and this share of them.
    least_words_left: int = 25
    least_share_left: float = 0.3


def evaluate_documents(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The measures and the verdict of every row of (doc_id, text, host).

    - n_words, word_chars, n_symbols: the words, their code points, and the characters of ``#*$%&|<>``;
    - n_dup_lines: the lines with a word that equal an earlier line of the text;
    - n_repeat_words: the words in three-word windows that stand in the text twice or more;
    - base_failed: the text is too short or too repetitive;
    - removed_lines, n_removed_words: the numbers, from 1, of its boilerplate lines, and their words;
    - depleted: too little is left without these;
    - kept: neither failed nor depleted.

    Lines are compared in lower case, with all numbers alike and white space evened out. Exact copies of a text count
    as one document, so being copied never makes a text boilerplate. A line exactly at the limit stays.

    Whole texts are measured, however long. A null or empty text has no words and fails. Rows with a null host form
    one host. Rows that repeat, share a doc_id or have none each get their own row. An empty table gives an empty
    result, and other columns are ignored.
    """
    return _evaluate_rules(documents, limits, host).drop("key")


def clean_documents(
    documents: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The rows that ``judge`` keeps, with all their columns, and without their boilerplate lines.

    Where a text changes, a column ``n_chars`` is given its new length.
    """
    kept = (
        _evaluate_rules(documents, limits, host)
        .filter("kept")
        .select("key", "removed_lines")
        .distinct()
    )
    keyed = documents.select(
        frames.row_key(host, "text").alias("key"), frames.row_struct()
    )
    rows = frames.skew_join(keyed, kept, "key")
    is_changed = size("removed_lines") > 0
    text = when(
        is_changed, _remove_lines(col("row.text"), col("removed_lines"))
    ).otherwise(col("row.text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    return rows.withColumn("text", text).select(row.alias("row")).select("row.*")


def _evaluate_rules(
    documents: DataFrame, limits: QualityThresholds, host: str
) -> DataFrame:
    measured = materialize(_compute_text_metrics(documents, host), "measures")
    removals = (
        frames.skew_join(
            measured.select("key", inline("lines")),
            _find_boilerplate_lines(measured, limits),
            "line",
        )
        .groupBy("key")
        .agg(sort_array(collect_set(struct("line_no", "n_words"))).alias("removed"))
    )
    n_words = col("n_words")
    nothing = array().cast("array<int>")
    n_removed = aggregate(
        coalesce("removed.n_words", nothing),
        lit(0).cast("long"),
        lambda total, n: total + n,
    )
    least_left = greatest(
        lit(limits.least_words_left), limits.least_share_left * n_words
    )
    depleted = (n_removed > 0) & (n_words - n_removed < least_left)
    failed = (n_words < limits.least_words) | (
        100 * col("n_repeat_words") > limits.most_repeated_percent * n_words
    )
    return frames.skew_join(measured, removals, "key", "left").select(
        "key",
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        coalesce("removed.line_no", nothing).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        depleted.alias("depleted"),
    )


def _compute_text_metrics(documents: DataFrame, host: str) -> DataFrame:
    """All that the rules need to know of each text, which is read only here."""
    split = documents.select(
        "doc_id",
        frames.row_key(host, "text").alias("key"),
        xxhash64(host).alias("host"),
        frames.text_or_empty().alias("text"),
        frames.words().alias("words"),
    )
    lines = F.split("text", "\n")
    worded_lines = F.filter(lines, lambda line: line.rlike(frames.WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": bind(
            worded_lines, lambda worded: size(worded) - size(array_distinct(worded))
        ),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return split.select(
        "doc_id",
        "key",
        "host",
        xxhash64("text").alias("content"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.filter(transform(lines, _hash_line), lambda line: line["n_words"] > 0).alias(
            "lines"
        ),
    )


def _hash_line(line: Column, index: Column) -> Column:
    """A hash of the host and the normalised line, with the line's number and its count of words."""
    return bind(
        frames.words(regexp_replace(lower(line), "[0-9]+", "0")),
        lambda words: struct(
            xxhash64("host", words).alias("line"),
            (index + 1).alias("line_no"),
            size(words).alias("n_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """The words covered by windows that repeat. Sorting brings equal windows together, so long texts stay cheap."""

    def windows(words: Column) -> Column:
        def window(start: Column) -> Column:
            content = xxhash64(*(words[start + step] for step in range(_WINDOW_WORDS)))
            return struct(content.alias("content"), start.alias("start"))

        return sort_array(
            transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window)
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before, after = (
                get(ordered, place + step)["content"] == window["content"]
                for step in (-1, 1)
            )
            return before | after

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        steps = transform(
            starts,
            lambda start, at: F.least(start - get(starts, at - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(steps, lit(0), lambda total, step: total + step)

    count = bind(bind(bind(words, windows), repeated_starts), covered)
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def _find_boilerplate_lines(
    measured: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """The hashes of the lines that stand in more distinct texts than their host allows."""
    least, most = map(lit, limits.line_documents)
    n_texts = count_distinct("content")
    limit = F.least(greatest(limits.line_share * n_texts, least), most)
    allowed = measured.groupBy("host").agg(limit.alias("allowed"))
    shared = (
        measured.select("host", "content", explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(n_texts.alias("n_texts"))
        .filter(col("n_texts") > least)
    )
    return (
        frames.skew_join(shared, allowed, "host")
        .filter(col("n_texts") > col("allowed"))
        .select("line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        numbers = array_except(sequence(lit(1), size(lines)), line_numbers)
        return array_join(transform(numbers, lambda number: lines[number - 1]), "\n")

    return bind(F.split(text, "\n"), rest)
