"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random
from itertools import product

import pytest

from meterhouse.llm.deobfuscation import iter_lattice_arcs, restore_text
from meterhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    frame,
    get_physical_plan,
    generate_sentence,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("idiot", "stupid", "loser", "fool")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(22)
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    texts = [
        (
            i,
            f"{generate_sentence(rng, 15)} a {rng.choice(INSULTS) if toxic else 'good'} {generate_sentence(rng, 15)}",
        )
        for i, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 0), (999, 1)]
    edge_case_texts = [(None, "unlabelled"), (3, None), (500, "xyz" * 400_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts + edge_case_texts), "label"
    )
    return fit_toxicity(
        docs_df,
        with_conflicting_columns(
            frame(spark, labels + edge_case_labels, LABEL_SCHEMA), "text"
        ),
    )


def test_character_model_counts_ngrams_from_all_documents(model):
    assert model.characters.count(" good") == 300
    assert model.characters.count("lled ") == 1


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1d10t", "idiot"),
        ("$tup!d,", "stupid"),
        ("10$3R!!", "loser"),
        ("st*pid", "stupid"),
        ("good i d i o t.", "good idiot"),
        ("a s t u p i d", "a stupid"),
        ("l.o.s.e.r", "loser"),
        ("stuuuupid fooooool", "stupid fool"),
        ("iiddiioott", "idiot"),
        ("5-t-u-u-p-1-d", "stupid"),
        ("fool$$$ good###", "fool good"),
        ('A "good" fool, 1984; good-fool', "a good fool good fool"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, disguised, plain):
    assert model.characters.decoder.restore(disguised) == plain


@pytest.mark.parametrize("token", ["1d1*t", "f000l", "a_5_t", "g00-d|"])
def test_viterbi_finds_minimum_cost_path(model, token):
    def compute_path_cost(path: tuple) -> float:
        words = [f" {word} " for word in "".join(letter for letter, _ in path).split()]
        ngrams = (word[:end][-5:] for word in words for end in range(2, len(word) + 1))
        return sum(cost for _, cost in path) + sum(map(model.characters.cost, ngrams))

    paths = product(
        *(iter_lattice_arcs(token, position) for position in range(len(token)))
    )
    assert model.characters.decoder.viterbi(token)[1] == pytest.approx(
        min(map(compute_path_cost, paths))
    )


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    context = generate_sentence(random.Random(23), 30)
    suffixes = ["good", "idiot", "1d10t", "I D I O T", "idioooot"]
    docs_df = documents(spark, enumerate(f"{context} {suffix}" for suffix in suffixes))
    scores = collect_by_doc_id(score_toxicity(docs_df, model), "score")
    assert scores[0] < 0.05 and scores[1] > 0.9
    assert scores[2] == scores[3] == scores[4] == scores[1]
    assert (
        collect_by_doc_id(restore_text(docs_df, model.characters), "restored")[2]
        == f"{context[:-1]} idiot"
    )
    assert "Exchange" not in get_physical_plan(score_toxicity(docs_df, model))


def test_handles_edge_cases(spark, model):
    long_text = (
        generate_sentence(random.Random(24), 200_000)
        + " x 1" * 300_000
        + " idiot" * 3000
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "fool"),
        (3, "good"),
        (3, "good"),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    scores = [
        row.score
        for row in assert_conflicting_columns_preserved(score_toxicity(docs_df, model))
    ]
    assert [round(score) for score in scores] == [0, 0, 1, 0, 0, 1]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("rows, score", [([], 1 / 10), ([(1, "fool")], 2 / 11)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, score):
    model = fit_toxicity(documents(spark, rows), frame(spark, [(1, 1)], LABEL_SCHEMA))
    scored_df = score_toxicity(documents(spark, [(5, "4ny text")]), model)
    assert scored_df.first().score == pytest.approx(score)
