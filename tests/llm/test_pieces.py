"""Tests for sampled SentencePiece segmentation."""

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterhouse.llm.kernels import mix64, vocabulary_path
from meterhouse.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    frame,
    get_physical_plan,
    generate_sentence,
    with_conflicting_columns,
)

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel.from_file(spark, vocabulary_path(MODEL_FILE))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(MODEL_FILE))


def generate_seeds(n: int) -> np.ndarray:
    return mix64(np.arange(1, n + 1, dtype=np.uint64))


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1000])
def test_samples_follow_exact_distribution(model, processor, alpha):
    n = 60_000
    paths = list(enumerate_segmentations(processor, "▁thé▁end"))
    log_weights = np.array(
        [alpha * model.log_probabilities[list(path)].sum() for path in paths]
    )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    sample_counts = Counter(
        map(
            tuple,
            model.sample(pa.array(["thé end"] * n), generate_seeds(n), alpha).tolist(),
        )
    )
    assert set(sample_counts) <= set(paths) and len(paths) > 20
    for path, probability in zip(paths, probabilities):
        assert (
            abs(sample_counts[path] - n * probability)
            <= 4.5 * math.sqrt(n * probability) + 1
        )


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text(" ▁\n\x00aé😀<s>"), min_size=1, max_size=4))
def test_text_round_trips_with_model_and_sentencepiece_decoders(
    model, processor, texts
):
    ids = model.sample(pa.array(texts), generate_seeds(len(texts)), 0.3)
    assert model.decode(ids) == texts
    assert [processor.decode(row) for row in ids.tolist()] == texts


def test_sampling_is_deterministic_per_key_and_seed(spark, model):
    text = generate_sentence(random.Random(10), 60)
    docs_df = documents(spark, [(i, text) for i in range(12)])
    baseline = collect_by_doc_id(encode_pieces(docs_df, model), "piece_ids")
    repartitioned = collect_by_doc_id(
        encode_pieces(docs_df.filter("doc_id > 4").repartition(3), model), "piece_ids"
    )
    assert repartitioned == {i: baseline[i] for i in range(5, 12)}
    reseeded = collect_by_doc_id(encode_pieces(docs_df, model, seed=1), "piece_ids")
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 24
    assert "Exchange" not in get_physical_plan(encode_pieces(docs_df, model))


def test_handles_edge_case_rows(spark, model):
    long_text = (
        generate_sentence(random.Random(11), 200_000)
        + "a" * 2_000_000
        + "x"
        + "─" * 9_000
    )
    rows = [
        (1, None),
        (2, ""),
        (None, " no key"),
        *[(3, "a repeated row")] * 2,
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "piece_ids", "decoded")
    result_rows = assert_conflicting_columns_preserved(
        decode_pieces(encode_pieces(docs_df, model), model)
    )
    assert [row.decoded for row in result_rows] == [text or "" for _, text in rows]
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids) for row in result_rows
    )
    assert (
        result_rows[0].piece_ids == []
        and result_rows[3].piece_ids == result_rows[4].piece_ids
    )
    assert encode_pieces(documents(spark, []), model).collect() == []

    edge_case_rows = [
        (None,),
        ([],),
        ([1, None, -5, 99_999, 2],),
        ([int(model.byte_ids[0xFF])],),
    ]
    decoded_rows = decode_pieces(
        frame(spark, edge_case_rows, "piece_ids array<int>"), model
    ).collect()
    assert [row.decoded for row in decoded_rows] == ["", "", "", "\ufffd"]
