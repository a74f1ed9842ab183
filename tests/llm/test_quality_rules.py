"""Tests for the quality rules: line-level cleaning followed by document-level filtering."""

import random
from collections import Counter

from meterhouse.llm.quality_rules import QualityRules, assess_quality, filter_quality
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_sentence,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\u00a0",
        "😀 ",
        "# ",
        "a b a b a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    texts += ["a " * n for n in range(8)]
    actual = (
        assess_quality(documents(spark, enumerate(texts)))
        .select(*METRIC_COLUMNS)
        .collect()
    )
    assert actual == [compute_quality_metrics(text) for text in texts]


def test_removes_low_quality_lines_and_keeps_prose(spark):
    rng = random.Random(3)
    first_line = generate_sentence(rng, 40)
    unpunctuated_line = generate_sentence(rng, 30)[:-1]
    license_mention = f"{generate_sentence(rng, 30)} It is licensed under a rule."
    # Synthetic web page boilerplate, mapped to the expected removal reason.
    removal_reasons = {
        "Home | News | About us | Contact": "navigation",
        "» Read more": "navigation",
        "Copyright 2020. All rights reserved.": "boilerplate",
        "buy### now$$$ and&&& win%%% big***.": "punctuation",
        "posted in general": "punctuation",
    }
    retained_lines = ["", "No.", '"Yes!"', unpunctuated_line, license_mention]
    row = assess_quality(
        documents(
            spark, [(1, "\n".join([first_line, *removal_reasons, *retained_lines]))]
        )
    ).first()
    assert row.removed_lines == list(enumerate(removal_reasons.values(), 1))
    assert (row.clean_text, row.rejection) == (
        "\n".join([first_line, *retained_lines]),
        None,
    )


def test_documents_pass_at_threshold_and_fail_beyond_it(spark):
    def generate_distinct_words(n: int) -> str:
        return " ".join(f"w{i}" for i in range(n))

    line = generate_distinct_words(12)
    expected_rejections = {
        generate_distinct_words(10): None,
        generate_distinct_words(9): "too_short",
        f"a b c d e {generate_distinct_words(40)} a b c d e": None,
        f"a b c d e {generate_distinct_words(39)} a b c d e": "repetitive",
        f"{line}\n{'#' * len(line)}": None,
        f"{line}\n{'#' * len(line)}#": "lost_too_much",
    }
    docs_df = documents(spark, enumerate(expected_rejections))
    assert collect_by_doc_id(assess_quality(docs_df), "rejection") == dict(
        enumerate(expected_rejections.values())
    )
    assert set(
        collect_by_doc_id(filter_quality(docs_df, QualityRules(min_words=9)), "text")
    ) == {0, 1, 2, 4}


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence(random.Random(4), 100_000)
    valid_text = "This line has ten words and then it ends here."
    rows = [
        (1, None),
        (2, ""),
        (None, valid_text),
        (3, valid_text),
        (3, valid_text),
        (4, f"{long_text} {long_text}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words")
    assessed_rows = assert_conflicting_columns_preserved(assess_quality(docs_df))
    assert [row.n_words for row in assessed_rows] == [0, 0, 10, 10, 10, 200_000]
    assert assessed_rows[-1].n_repeat_words == 200_000
    filtered_rows = assert_conflicting_columns_preserved(
        filter_quality(docs_df.limit(5))
    )
    assert [(row.doc_id, row.n_words) for row in filtered_rows] == [
        (None, "mine"),
        *[(3, "mine")] * 2,
    ]
    assert filter_quality(docs_df).columns == docs_df.columns
    assert filter_quality(documents(spark, [])).collect() == []


def test_plan_has_no_udf_or_shuffle_and_computes_metrics_once(spark):
    plan = get_physical_plan(
        filter_quality(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("xxhash64") == 1
