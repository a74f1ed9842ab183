"""Tests for the corpus queries and pipeline, using the shared test tables."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterhouse.llm import queries, sql
from meterhouse.llm.pii import CORE_KINDS
from tests.comparison import assert_matches_sql, get_data_dir
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    documents,
    frame,
    generate_sentence,
    with_conflicting_columns,
)
from tests.llm.test_pii import find_spans_by_regex
from tests.llm.test_token_files import encode_with_reference_tokenizer


def get_column_by_key(scale: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet")
    return dict(sorted(zip(table.column(0).to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return get_column_by_key("sf0.01", "documents", "text")


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


def test_similar_documents_match_sql(spark, folder):
    assert_matches_sql(
        queries.similar_documents(spark, folder), sql.SIMILAR_DOCUMENTS, folder
    )


def test_url_verdicts_match_sql(spark, folder):
    assert_matches_sql(queries.url_verdicts(spark, folder), sql.URL_VERDICTS, folder)


def test_quality_verdicts_match_sql_and_labels(spark, folder):
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), sql.TEXT_MEASURES, folder
    )
    predictions = collect_by_doc_id(verdicts_df, "kept")
    labels = get_column_by_key("sf0.01", "labels", "quality")
    confusion = Counter(
        (label, predictions[doc_id]) for doc_id, label in labels.items()
    )
    assert confusion[1, True] > 20 * confusion[1, False]
    assert confusion[0, False] > 5 * confusion[0, True]


def test_personal_data_matches_regex_reference(spark, folder, texts):
    for row in queries.personal_data(spark, folder).collect():
        spans = find_spans_by_regex(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in CORE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_benchmark_leaks_flags_documents_containing_benchmark_items(
    spark, folder, texts
):
    items = [
        item.upper()
        for item in get_column_by_key("sf0.01", "benchmark", "text").values()
    ]
    expected = {
        i: any(item in text.upper() for item in items) for i, text in texts.items()
    }
    assert (
        collect_by_doc_id(queries.benchmark_leaks(spark, folder), "contaminated")
        == expected
    )
    assert any(expected.values())


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark):
    labels = get_column_by_key("sf0.1", "labels", "toxic")
    scored_rows = queries.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )


def test_deduplicated_lines_are_unique(spark, folder, texts):
    deduplicated = collect_by_doc_id(queries.deduplicated_lines(spark, folder), "text")
    input_lines = {line for text in texts.values() for line in text.split("\n") if line}
    output_counts = Counter(
        line for text in deduplicated.values() for line in text.split("\n") if line
    )
    assert deduplicated.keys() == texts.keys() and set(output_counts.values()) == {1}
    assert set(output_counts) <= input_lines and len(output_counts) > 0.98 * len(
        input_lines
    )


def test_token_index_matches_reference_tokenizer(spark, folder, texts):
    encoded = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, list(texts.values())
    )
    checksums = [
        zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)) for ids in encoded
    ]
    expected = list(
        zip(
            texts,
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            checksums,
        )
    )
    assert sorted(queries.token_file_index(spark, folder).collect()) == expected


def test_every_sampled_encoding_is_lossless(spark, folder, texts):
    assert collect_by_doc_id(
        queries.sampled_pieces(spark, folder), "lossless"
    ) == dict.fromkeys(texts, True)


def test_pipeline_filters_deduplicates_and_decontaminates(spark, tmp_path):
    rng = random.Random(25)
    first, second, third, duplicate_text, null_id_text, benchmark_text = (
        generate_sentence(rng, 90) for _ in range(6)
    )
    rows = [
        *[
            (1, f"{first}\nHome | News | Contact"),
            (2, None),
            (3, ""),
            (4, "a | b | c | " * 9),
        ],
        *[(5, f"{first}!\n{second}"), (6, second)],
        *[(7, third), (8, f"Quite {third}"), (9, duplicate_text), (9, duplicate_text)],
        *[
            (10, f"{generate_sentence(rng, 200)} {benchmark_text.upper()}"),
            (None, null_id_text),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "0L AS n_chars")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = frame(spark, [(0, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*docs_df.columns, "piece_ids", "n_pieces", "lossless"]
    result_rows = assert_conflicting_columns_preserved(result_df)
    expected = [
        (1, first),
        (5, second),
        (7, third),
        (9, duplicate_text),
        (None, null_id_text),
    ]
    assert Counter(row[:2] for row in result_rows) == Counter(expected)
    assert all(row.lossless and row.n_chars == len(row.text) for row in result_rows)


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, folder)
        assert result_df.dtypes[:5] == empty_df.dtypes and result_df.collect() == []
