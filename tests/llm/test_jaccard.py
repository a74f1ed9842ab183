"""Tests for the Jaccard similarity join and its connected components."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm import jaccard
from meterhouse.llm.cliques import find_cliques
from meterhouse.llm.components import find_component_roots
from meterhouse.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join
from meterhouse.llm.shingles import ShingleSets, bitmap_matrix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    frame,
    generate_sentence,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[i : i + width]) for i in starts}


def cluster_by_brute_force(texts: list[str], similarity: Similarity) -> list[tuple]:
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    roots, n_links = list(range(len(texts))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and Fraction(len(a & b), len(a | b)) >= threshold:
            n_links.update([i, j])
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [(i, len(shingle_sets[i]), roots[i], n_links[i]) for i in range(len(texts))]


def generate_near_duplicate_texts(seed: int) -> list[str]:
    """Generate chains of near-duplicate texts, many of which share a common passage."""
    rng = random.Random(seed)
    passage = generate_sentence(rng, 25)
    texts = [
        generate_sentence(rng, n) + rng.choice(["", f" {passage}"])
        for n in (1, 2, 4, 20, 40, 62, 125)
    ]
    for _ in range(200):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1)] = [generate_sentence(rng, 1)]
        texts.append(rng.choice([" ", "\t\n"]).join(words))
    return [*texts, texts[6].upper(), " \n", "\u00a0"]


def make_near_duplicate(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def test_bitmaps_never_underestimate_overlap():
    texts = generate_near_duplicate_texts(17)[:60]
    shingle_sets = ShingleSets.of(pa.array(texts), 3)
    bitmaps = bitmap_matrix(shingle_sets.signatures().to_pylist())
    for i, text in enumerate(texts):
        overlaps = shingle_sets.overlaps(i, np.arange(len(texts)))
        assert overlaps.tolist() == [
            len(get_shingles(text, 3) & get_shingles(t, 3)) for t in texts
        ]
        hamming_distances = np.bitwise_count(bitmaps[i] ^ bitmaps).sum(axis=1)
        assert (
            2 * overlaps
            <= shingle_sets.sizes[i] + shingle_sets.sizes - hamming_distances
        ).all()


@pytest.mark.parametrize(
    "similarity, cell_rows", [(Similarity(3, 0.9), 1024), (Similarity(), 4)]
)
def test_links_and_components_match_brute_force(spark, similarity, cell_rows):
    texts = generate_near_duplicate_texts(18)
    result_df = jaccard_join(
        documents(spark, enumerate(texts)), similarity, cell_rows=cell_rows
    )
    assert sorted(result_df.collect()) == cluster_by_brute_force(texts, similarity)


def test_star_linking_of_skewed_blocks_preserves_components(spark):
    texts = generate_near_duplicate_texts(19)
    similarity = Similarity(2, 0.85)
    docs_df = documents(spark, enumerate(texts))
    actual = jaccard_join(docs_df, similarity, count_links=False, cell_rows=4).collect()
    assert sorted(actual) == [
        row[:3] for row in cluster_by_brute_force(texts, similarity)
    ]


def test_links_inside_and_outside_cliques_are_counted_once(spark):
    rng = random.Random(22)
    similarity = Similarity(3, 0.9)
    base_text = generate_sentence(rng, 160)
    originals = [
        base_text,
        make_near_duplicate(rng, base_text, 2),
        make_near_duplicate(rng, base_text, 5),
        generate_sentence(rng, 130),
    ]
    change_counts = rng.choices([0, 1, 2, 3], weights=[1, 8, 2, 1], k=240)
    texts = [make_near_duplicate(rng, rng.choice(originals), n) for n in change_counts]
    texts += texts[:20]
    result_df = jaccard_join(
        documents(spark, enumerate(texts)), similarity, cell_rows=16
    )
    assert sorted(result_df.collect()) == cluster_by_brute_force(texts, similarity)


def test_large_near_duplicate_clique_produces_no_tiles(spark, monkeypatch):
    tile_row_counts = []
    original_in_tiles = jaccard._in_tiles

    def spy_in_tiles(cells_df):
        tiles_df = original_in_tiles(cells_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_in_tiles", spy_in_tiles)
    rng = random.Random(23)
    base_text = generate_sentence(rng, 150)
    docs_df = documents(
        spark, ((i, make_near_duplicate(rng, base_text, 1)) for i in range(2000))
    )
    result_df = jaccard_join(docs_df, Similarity(3, 0.9), cell_rows=64)
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 1999, 2000)
    ]
    assert tile_row_counts == [0]


def test_clique_excludes_sets_that_could_fall_below_threshold(spark):
    core = list(range(100))
    shingle_sets = [
        core,
        core[5:],
        core[:95],
        core[:40] + core[46:],
        [*core, *range(100, 106)],
    ]
    rows = [(node, 7, shingles, node + 1) for node, shingles in enumerate(shingle_sets)]
    schema_ddl = "node bigint, crowd bigint, shingles array<bigint>, copies bigint"
    cliques_df = find_cliques(
        frame(spark, [*rows, (9, 8, core, 4)], schema_ddl), Fraction(9, 10)
    )
    assert sorted(cliques_df.collect()) == [(0, 0, 5), (1, 0, 4), (2, 0, 3), (9, 9, 0)]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_text("a", 90),
        make_text("a", 100),
        make_text("b", 89),
        make_text("b", 100),
    ]
    result_df = jaccard_join(documents(spark, enumerate(texts)), Similarity(3, 0.9))
    assert collect_by_doc_id(result_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_finds_component_roots_of_long_chain_and_star_graph(spark):
    chain = random.Random(20).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    roots = dict(
        find_component_roots(
            frame(spark, edges, "source bigint, target bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_sentence(random.Random(21), 200_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (2, ""),
            (None, "two words"),
            (3, "Two words"),
            (3, "Two words"),
        ],
        *[
            (None, "alone"),
            (4, long_text),
            (5, long_text + " more"),
            (5, "shares only its id"),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "document", "digest"
    )
    joined_rows = (
        jaccard_join(docs_df).select("doc_id", "component_id", "n_links").collect()
    )
    assert Counter(joined_rows) == {
        **{(1, 1, 0): 1, (2, 2, 0): 2, (None, 3, 2): 1, (3, 3, 2): 2},
        **{(None, None, 0): 1, (4, 4, 1): 1, (5, 4, 1): 1, (5, 5, 0): 1},
    }
    deduped_rows = assert_conflicting_columns_preserved(drop_near_duplicates(docs_df))
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        rows[i] for i in (0, 1, 2, 4, 6, 7, 9)
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert jaccard_join(documents(spark, [])).collect() == []
