"""From raw documents to token ids for training: clean, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, recomputing ``n_chars`` whenever the text changes.
Columns other than ``doc_id``, ``text`` and ``n_chars`` pass through regardless of their names and
values, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterhouse.llm.decontamination import decontaminate
from meterhouse.llm.jaccard import Similarity, drop_near_duplicates
from meterhouse.llm.kernels import vocabulary_path
from meterhouse.llm.line_dedup import drop_duplicate_lines
from meterhouse.llm.pieces import PieceModel, encode_pieces
from meterhouse.llm.quality_rules import filter_quality
from meterhouse.llm.queries import PIECE_MODEL
from meterhouse.session import start_session
from meterhouse.sources.dataset import read_table
from meterhouse.sources.scratch import apply_materialized_steps


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and documents that are short, repetitive or mostly junk.

    Null and empty texts are dropped. Duplicate rows and null ids get no special handling.
    """
    return _recompute_char_count(filter_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and documents left with no lines.

    Null ids sort last. Rows with the same id and text get the same result, and null or empty
    texts pass through unchanged.
    """
    return _recompute_char_count(drop_duplicate_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster (Jaccard 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Null or empty texts are never clustered and are all kept.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove rows whose text contains a benchmark passage. Null or empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` flag.

    A null or empty text has no pieces, and duplicate rows get identical encodings.
    """
    return encode_pieces(
        docs, PieceModel.from_file(spark, vocabulary_path(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of a data directory.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an
    executor requires recomputing at most part of one stage.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_materialized_steps(read_table(spark, sf_dir, "documents"), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    options = parser.parse_args()
    run(start_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
