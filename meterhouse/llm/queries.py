"""Queries that run each corpus operator on full tables with its production settings.

The data directory contains ``documents``, ``benchmark``, ``labels`` and ``pages`` as Parquet.
Tokenizers are loaded from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from meterhouse.llm.decontamination import find_leaks
from meterhouse.llm.jaccard import Similarity, jaccard_join
from meterhouse.llm.kernels import vocabulary_path
from meterhouse.llm.line_dedup import dedup_lines
from meterhouse.llm.pieces import PieceModel, encode_pieces
from meterhouse.llm.pii import CORE_KINDS, find_pii
from meterhouse.llm.quality_rules import assess_quality
from meterhouse.llm.token_files import TokenEncoder, read_token_files, write_token_files
from meterhouse.llm.toxicity import fit_toxicity, score_toxicity
from meterhouse.llm.url_filter import classify_urls
from meterhouse.operators.frames import create_literal_df
from meterhouse.sources.dataset import read_table
from meterhouse.sources.scratch import create_temp_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3

# Host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts per core kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and match positions."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines within edit distance 1 of an earlier line."""
    return dedup_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "cast(size(removed_lines) AS bigint) AS n_removed",
        "removed_lines",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard >= 0.9 on three-word shingles."""
    return jaccard_join(
        _read_documents(spark, data_dir), Similarity(width=3, threshold=0.9)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line count and filter result."""
    return assess_quality(_read_documents(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "coalesce(rejection IN ('too_short', 'repetitive'), false) AS base_failed",
        "rejection IS NULL AS kept",
        "rejection",
        "cast(size(removed_lines) AS bigint) AS n_removed_lines",
        "lost_share",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    path = vocabulary_path(WORD_TOKENIZER)
    encoder = TokenEncoder.from_file(spark, path, END_OF_DOCUMENT_ID, by_word=True)
    output_dir = create_temp_dir(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), encoder, output_dir)
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampled SentencePiece encoding of each document and whether it round-trips."""
    model = PieceModel.from_file(spark, vocabulary_path(PIECE_MODEL))
    return encode_pieces(_read_documents(spark, data_dir), model).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path (not canonicalized), matching rule and verdict."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules_df = create_literal_df(
        spark, dict.fromkeys(("host", "path", "verdict"), "string"), URL_RULES
    )
    return classify_urls(pages_df, rules_df, canonical_hosts=False).drop("url")
