"""Text quality filtering: remove non-prose lines, then apply document-level quality rules.

All logic uses built-in expressions over per-row arrays. There are no Python UDFs, word-level
explodes or shuffles, and no step costs more than sorting a document's words.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm.columns import (
    named,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)

WHITESPACE = " \t\n\x0b\x0c\r"
SYMBOL_PATTERN = "[#*$%&|<>]"
PUNCTUATION_OR_SYMBOL_PATTERN = r"[\p{P}\p{S}]"
MENU_SEPARATOR_PATTERN = " [|>»›·•/] "
SENTENCE_ENDS = tuple(".!?…\"'”’»)。！？؟।")
REPEAT_WINDOW = 5

# Link and button labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
)

# Phrases that mark a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the line-level and document-level quality rules.

    Attributes:
        max_mark_share: A line fails ``punctuation`` if its punctuation and symbol count exceeds
            both this fraction of its length and ``1.5 * n_words + 2``.
        min_unended_words: A line also fails ``punctuation`` if it has fewer words than this and
            no terminal punctuation.
        max_words_per_link: A line fails ``navigation`` if it has two or more separators such as
            ``|`` with at most this many words between them on average.
        navigation_lines: A line also fails ``navigation`` if it matches one of these
            (case-insensitive).
        boilerplate_phrases: A line fails ``boilerplate`` if it contains one of these
            (case-insensitive) and has at most ``max_notice_words`` words.
        max_lost_share: Reject documents that lose more than this fraction of their characters.
        min_words: Reject documents with fewer words than this.
        max_repeat_percent: Reject documents with a higher percentage of words in repeated 5-grams.
    """

    max_mark_share: float = 0.2
    min_unended_words: int = 6
    max_words_per_link: int = 4
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 25
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column, selector: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + selector(x))


def _words(text: Column) -> Column:
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    return "(?iu:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by 5-grams that occur more than once in the text."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, index + step)["text"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(duplicate_starts, index - 1), lit(REPEAT_WINDOW))

        return _array_sum(
            transform(duplicate_starts, count_newly_covered), lambda count: count
        )

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    # Fast path: if all hashes are distinct, no n-gram repeats, so most documents skip the sort.
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    all_distinct = size(array_distinct(hashes)) == size(words) - (REPEAT_WINDOW - 1)
    exact_count = _let(
        _let(sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule a trimmed line fails, or null if it is empty or passes all rules."""

    def apply_rules(n_words: Column) -> Column:
        def is_menu(n_separators: Column) -> Column:
            n_link_words = n_words - n_separators
            return (n_separators >= 2) & (
                n_link_words <= rules.max_words_per_link * (n_separators + 1)
            )

        def has_excess_punctuation(n_marks: Column) -> Column:
            return (n_marks > rules.max_mark_share * length(line)) & (
                n_marks > 1.5 * n_words + 2
            )

        is_link = line.rlike(
            rf"^\W*+{_build_phrase_pattern(rules.navigation_lines)}\W*+$"
        )
        is_boilerplate = line.rlike(_build_phrase_pattern(rules.boilerplate_phrases))
        is_short = n_words <= rules.max_notice_words
        is_fragment = (n_words < rules.min_unended_words) & ~right(line, lit(1)).isin(
            *SENTENCE_ENDS
        )
        return (
            when(
                _let(_count(line, MENU_SEPARATOR_PATTERN), is_menu)
                | (is_short & is_link),
                "navigation",
            )
            .when(is_short & is_boilerplate, "boilerplate")
            .when(
                is_fragment
                | _let(
                    _count(line, PUNCTUATION_OR_SYMBOL_PATTERN), has_excess_punctuation
                ),
                "punctuation",
            )
        )

    return when(line != "", _let(size(_words(line)), apply_rules))


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, index: Column) -> Column:
        return _let(
            btrim(line, lit(WHITESPACE)),
            lambda trimmed: struct(
                index.alias("line"),
                line.alias("text"),
                length(trimmed).alias("n_chars"),
                _first_failed_rule(trimmed, rules).alias("rule"),
            ),
        )

    return transform(split(text, "\n"), evaluate_line)


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    non_blank = F.filter(lines, lambda line: line["n_chars"] > 0)["text"]
    passed = F.filter(lines, lambda line: line["rule"].isNull())
    failed = F.filter(lines, lambda line: line["rule"].isNotNull())
    removed_chars, total_chars = (
        _array_sum(subset, lambda line: line["n_chars"]) for subset in (failed, lines)
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count(text, SYMBOL_PATTERN).alias("n_symbols"),
        (size(non_blank) - size(array_distinct(non_blank)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
        concat_ws("\n", passed["text"]).alias("clean_text"),
        transform(failed, lambda line: line.dropFields("text", "n_chars")).alias(
            "removed_lines"
        ),
        (removed_chars / greatest(total_chars, lit(1))).alias("lost_share"),
    )


def assessment(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the columns added by `assess_quality` as a struct. ``text`` must be non-null."""

    def build_metrics(document_text: Column) -> Column:
        return _let(
            _words(document_text),
            lambda words: _let(
                _evaluate_lines(document_text, rules),
                lambda lines: _compute_metrics(document_text, words, lines),
            ),
        )

    def add_rejection_reason(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        rejection = (
            when(metrics["n_words"] < rules.min_words, "too_short")
            .when(is_repetitive, "repetitive")
            .when(metrics["lost_share"] > rules.max_lost_share, "lost_too_much")
        )
        return metrics.withField("rejection", rejection)

    return _let(_let(text, build_metrics), add_rejection_reason)


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and rejection reason to each document.

    Words are split on ASCII whitespace and lines on ``\\n``. The five counts are computed on the
    original text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    - ``clean_text``: the text without the lines that fail a rule. Blank lines are preserved.
    - ``removed_lines``: the zero-based ``line`` number and failed ``rule`` of each removed line.
    - ``lost_share``: the fraction of characters removed, measured on trimmed lines.
    - ``rejection``: ``too_short``, ``repetitive`` or ``lost_too_much``; null if accepted.

    Each row is evaluated independently, regardless of length, so duplicate rows get the same
    result. A value exactly at a threshold passes. Null or empty text has counts of 0 and is
    ``too_short``. Existing columns with these names are replaced. Empty input returns no rows.
    """
    return with_struct_fields(docs, assessment(sanitize_text(text_col), rules))


def filter_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with cleaned text and no added columns."""
    temp_col = unique_column_name(docs, "assessment")
    assessed_df = docs.withColumn(
        temp_col, explode(array(assessment(sanitize_text(text_col), rules)))
    )
    accepted_df = assessed_df.filter(named(temp_col)["rejection"].isNull())
    return accepted_df.withColumn(text_col, named(temp_col)["clean_text"]).drop(
        temp_col
    )
