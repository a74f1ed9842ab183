"""Tests for line deduplication."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    is_within_edit_distance,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distance,
    generate_sentence,
    with_conflicting_columns,
    apply_random_edits,
)


def deduplicate_lines_by_brute_force(
    texts: list[str], max_edits: int, min_chars: int
) -> list[tuple]:
    def is_duplicate(line: str, seen_line: str) -> bool:
        meets_min_length = min(len(line), len(seen_line)) >= min_chars
        return line == seen_line or (
            meets_min_length and edit_distance(line, seen_line) <= max_edits
        )

    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            if line.strip() and any(
                is_duplicate(line.strip(), seen_line) for seen_line in seen
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(line.strip())
        results.append((doc_id, "\n".join(retained_lines), removed_indices))
    return results


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab", max_size=8), st.text("ab", max_size=8), st.integers(0, 3))
def test_is_within_edit_distance_matches_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(15)
    base_lines = ["".join(rng.choices("ab😀", k=rng.randint(5, 14))) for _ in range(25)]

    def generate_line() -> str:
        edited_line = apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, 4), "ab😀"
        )
        return rng.choice([edited_line] * 8 + ["", f"  {edited_line}\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(90)
    ]
    docs_df = documents(spark, rng.sample(list(enumerate(texts)), len(texts)))
    actual = sorted(dedup_lines(docs_df, max_edits, min_near_chars=7).collect())
    assert actual == deduplicate_lines_by_brute_force(texts, max_edits, 7)


def test_keeps_first_occurrence_of_frequent_exact_and_near_duplicates(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "'Shared by all.\nThis page was seen ' || (1000 + id) || ' times' AS text",
    )
    deduped_rows = drop_duplicate_lines(docs_df).collect()
    assert deduped_rows == [(0, "Shared by all.\nThis page was seen 1000 times")]


def test_long_single_character_runs_avoid_per_position_comparisons(spark):
    texts = [
        "-" * 100_000,
        "-" * 100_001,
        "-" * 50_000 + "+" + "-" * 50_000,
        "-" * 99_998,
    ]
    deduped_rows = drop_duplicate_lines(documents(spark, enumerate(texts))).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [0, 3]


def test_handles_edge_case_rows(spark):
    long_line = generate_sentence(random.Random(16), 20_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, "kept by 3\nonly here"),
            (3, "kept by 3"),
            (3, "kept by 3"),
        ],
        *[
            (4, long_line),
            (5, f"{long_line[:999]}x{long_line[999:]}\n"),
            (6, "t\na"),
            (6, "t\nb"),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed_lines", "place", "document"
    )
    deduped_rows = assert_conflicting_columns_preserved(drop_duplicate_lines(docs_df))
    assert all(row.removed_lines == "mine" for row in deduped_rows)
    actual = Counter((row.doc_id, row.text) for row in deduped_rows if row.doc_id != 6)
    assert actual == Counter([*rows[:2], (None, "only here"), *rows[3:6]])
    assert sorted(row.text for row in deduped_rows if row.doc_id == 6) in (
        ["a", "t\nb"],
        ["b", "t\na"],
    )
    assert dedup_lines(documents(spark, [])).collect() == []
