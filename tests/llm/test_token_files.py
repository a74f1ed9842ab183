"""Tests for encoding documents and for writing and reading token files."""

import random
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterhouse.llm import token_files
from meterhouse.llm.kernels import vocabulary_path
from meterhouse.llm.token_files import TokenEncoder, read_token_files, write_token_files
from tests.llm.corpus import documents, generate_sentence, with_conflicting_columns

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def encode_with_reference_tokenizer(
    file_name: str, texts: list[str | None], end_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(token_files, "WORD_CACHE_BYTES", 10_000)
    encoder = TokenEncoder.from_file(
        spark, vocabulary_path(WORD_LEVEL), 2, by_word=True
    )
    rng = random.Random(7)
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u2003\u0301\x00'sSΣİé1.😀한",
        "'re",
        "<|endoftext|>",
        "ab" * 30,
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == encode_with_reference_tokenizer(WORD_LEVEL, texts)
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder.from_file(spark, vocabulary_path(BYTE_LEVEL), 2, by_word=True)


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_memory_mapped_shards_match_reference_tokens_and_offsets(
    spark, tmp_path, end_id, id_type
):
    rng = random.Random(8)
    texts = [generate_sentence(rng, rng.randint(1, 50)) for _ in range(200)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = documents(session, rng.sample(list(enumerate(texts)), len(texts)))
    output_dir = tmp_path / "token files"
    encoder = TokenEncoder.from_file(spark, vocabulary_path(BYTE_LEVEL), end_id)
    shards = (
        write_token_files(docs_df, encoder, str(output_dir)).orderBy("shard").collect()
    )

    expected = encode_with_reference_tokenizer(BYTE_LEVEL, texts, end_id)
    expected_offsets = [0, *accumulate(map(len, expected))]
    assert len(shards) == 4
    token_arrays = [
        np.memmap(output_dir / f"{shard.name}.tokens", id_type, "r") for shard in shards
    ]
    assert np.concatenate(token_arrays).tolist() == list(chain(*expected))
    for shard in shards:
        offsets = (
            np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")
            + shard.first_token
        )
        assert (
            offsets.tolist()
            == expected_offsets[shard.first_document :][: shard.n_documents + 1]
        )
    stored_rows = sorted(read_token_files(spark, str(output_dir)).collect())
    assert stored_rows == [
        (i, expected_offsets[i], len(ids), ids) for i, ids in enumerate(expected)
    ]


def test_handles_edge_cases(spark, tmp_path):
    encoder = TokenEncoder.from_file(
        spark, vocabulary_path(WORD_LEVEL), 2, by_word=True
    )
    long_text = generate_sentence(random.Random(9), 200_000)
    rows = [
        (-1, long_text),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "last"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]), "content", "start")
    write_token_files(docs_df, encoder, str(tmp_path / "odd"))
    stored_rows = (
        read_token_files(spark, str(tmp_path / "odd"), packed=True)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert actual == encode_with_reference_tokenizer(
        WORD_LEVEL, [text for _, text in rows]
    )

    assert (
        write_token_files(documents(spark, []), encoder, str(tmp_path / "none")).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, str(tmp_path / "odd"))
