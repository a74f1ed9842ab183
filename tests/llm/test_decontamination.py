"""Tests for benchmark decontamination. All items and their corrupted copies are synthetic."""

import random
import re

import pytest

from meterhouse.llm.decontamination import MatchRule, decontaminate, find_leaks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    edit_distance,
    frame,
    get_physical_plan,
    generate_sentence,
    with_conflicting_columns,
    apply_random_edits,
)

ITEM_SCHEMA = "item_id bigint, text string"


def normalize_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def find_leaks_by_full_alignment(
    text: str, items: list[str], rule: MatchRule
) -> list[tuple]:
    leaks = []
    for item_id, item in enumerate(items):
        normalized = normalize_text(item).rstrip()
        passages = [
            normalized[start:end] for start, end in rule.passages(len(normalized))
        ]
        distances = [
            edit_distance(passage, normalize_text(text), anywhere=True)
            for passage in passages
        ]
        if match_distances := [
            edits for edits in distances if edits <= rule.budget(len(passages[0]))
        ]:
            leaks.append(
                (item_id, len(match_distances) / len(passages), min(match_distances))
            )
    return leaks


@pytest.mark.parametrize(
    "rule, block_chars",
    [
        (MatchRule(), 1 << 20),
        (MatchRule(30, 10, error_rate=0.2, q=3, min_item_chars=12), 120),
    ],
)
def test_find_leaks_matches_full_alignment(spark, rule, block_chars):
    rng = random.Random(12)
    items = [generate_sentence(rng, n_words) for n_words in (1, 5, 8, 12, 18)]
    texts = []
    for _ in range(90):
        item = rng.choice(items[1:])
        corrupted = apply_random_edits(
            rng, item[rng.choice([0, 0, 4]) :], rng.randint(0, len(item) // 5)
        )
        texts.append(
            " ".join(
                rng.sample(
                    [corrupted, generate_sentence(rng, 3), generate_sentence(rng, 2)], 3
                )
            )
        )
    benchmark_df = frame(spark, enumerate(items), ITEM_SCHEMA)
    annotated_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark_df, rule, block_chars
    )
    actual = {
        doc_id: [(leak.item_id, leak.coverage, leak.edits) for leak in leaks]
        for doc_id, leaks in collect_by_doc_id(annotated_df, "leaks").items()
    }
    assert actual == {
        i: find_leaks_by_full_alignment(text, items, rule)
        for i, text in enumerate(texts)
    }
    assert 20 < sum(map(bool, actual.values())) < 90


def test_span_offsets_refer_to_original_text(spark):
    rng = random.Random(13)
    item = generate_sentence(rng, 40)
    prefix = "😀 ...  " + generate_sentence(rng, 20) + "\n\n"
    noisy_item = item[:-1].upper().replace(" ", "!!  ")
    texts = [
        prefix + noisy_item + "? " + generate_sentence(rng, 9),
        prefix + item[50:135],
        item[:50],
        item[50:100],
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    benchmark_df = frame(spark, [(7, item)], ITEM_SCHEMA)
    leaks = collect_by_doc_id(find_leaks(docs_df, benchmark_df), "leaks")
    assert leaks[0] == [(7, len(prefix), len(prefix + noisy_item), 1.0, 0)]
    assert 0 < leaks[1][0].coverage < 0.5
    assert set(collect_by_doc_id(decontaminate(docs_df, benchmark_df), "text")) == {
        2,
        3,
    }


def test_single_block_benchmark_avoids_shuffle(spark):
    rng = random.Random(15)
    item = generate_sentence(rng, 20)
    docs_df = documents(spark, enumerate([item, generate_sentence(rng, 20)]))
    clean_df = decontaminate(docs_df, frame(spark, [(1, item)], ITEM_SCHEMA))
    plan = get_physical_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert list(collect_by_doc_id(clean_df, "text")) == [1]


@pytest.mark.parametrize("block_chars", [1 << 21, 100])
def test_handles_edge_case_rows(spark, block_chars):
    rng = random.Random(14)
    item = generate_sentence(rng, 20)
    long_text = "a" * 60_000 + generate_sentence(rng, 200_000)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "Yes"),
        (5, "a" * 70),
    ]
    benchmark_df = with_conflicting_columns(frame(spark, items, ITEM_SCHEMA), "doc_id")
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes"),
        (None, item),
        *[(4, item)] * 2,
        (5, long_text + item),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "leaks", "item_id")
    annotated_rows = assert_conflicting_columns_preserved(
        find_leaks(docs_df, benchmark_df, block_chars=block_chars)
    )
    leaked_item_ids = [[leak.item_id for leak in row.leaks] for row in annotated_rows]
    assert leaked_item_ids == [[], [], [], *[[None, 1]] * 3, [None, 1, 5]]
    clean_rows = assert_conflicting_columns_preserved(
        decontaminate(docs_df, benchmark_df, block_chars=block_chars)
    )
    assert [(row.doc_id, row.leaks) for row in clean_rows] == [
        (1, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]
    assert decontaminate(docs_df, frame(spark, [], ITEM_SCHEMA)).count() == len(rows)
    assert decontaminate(documents(spark, []), benchmark_df).collect() == []
