"""Toxicity scoring on deobfuscated text.

There is no built-in word list. Discriminative terms are selected from labelled documents in any
language, and a logistic regression is fitted on their length-normalized counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, ln, pmod, xxhash64

from meterhouse.llm.columns import named, sanitize_text
from meterhouse.llm.deobfuscation import CharacterModel, restore_text
from meterhouse.llm.kernels import (
    to_list_array,
    map_partitions,
    lengths_to_offsets,
    slice_batch,
    with_kernel_columns,
)
from meterhouse.operators.frames import summarize
from meterhouse.operators.lookups import broadcast_if_small
from meterhouse.sources.scratch import materialize

# Words of at least this length also emit a prefix stem, so that inflected forms share a term.
STEM_LETTERS = 5
STEM_MARK = "-"
# Minimum log-likelihood ratio for a term's association with toxicity to be significant.
MIN_LIKELIHOOD_RATIO_SCORE = 5.0
# Cap term counts per document, since further occurrences add no evidence.
MAX_TERM_COUNT_PER_DOCUMENT = 5
REG_PARAM = 3e-4


def _extract_terms(texts: pa.Array) -> tuple[pa.Table, np.ndarray]:
    """Return a (``document``, ``term``) row per word and stem, and each document's length norm."""
    word_lists = pc.split_pattern(texts, " ")
    words = pa.table(
        {"document": pc.list_parent_indices(word_lists), "term": word_lists.flatten()}
    )
    lengths = pc.utf8_length(words["term"])
    long_words = words.filter(pc.greater_equal(lengths, STEM_LETTERS))
    stems = pc.utf8_replace_slice(
        long_words["term"], STEM_LETTERS, 2**31 - 1, STEM_MARK
    )
    term_tables = [
        words.filter(pc.greater(lengths, 0)),
        long_words.set_column(1, "term", stems),
    ]
    return pa.concat_tables(term_tables), 1 / np.sqrt(
        pc.list_value_length(word_lists).to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with log odds of ``bias + sum(term weights) / sqrt(word count)``."""

    characters: CharacterModel
    terms: Sequence[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        occurrences, scales = _extract_terms(texts)
        term_indices = pc.index_in(
            occurrences["term"], pa.array(self.terms, texts.type)
        ).fill_null(-1)
        weights = np.append(self.weights, 0.0)[term_indices.to_numpy()]
        sums = np.bincount(
            occurrences["document"].to_numpy(), weights, minlength=len(texts)
        )
        return np.exp(-np.logaddexp(0, -(self.bias + sums * scales)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each slice's terms with capped total and toxic counts and toxic document frequency."""
    for texts, labels in (
        chunk for batch in batches for chunk in slice_batch(batch.columns)
    ):
        occurrences, _ = _extract_terms(texts)
        terms = occurrences["term"].combine_chunks().dictionary_encode()
        pair_keys = (
            terms.indices.to_numpy() * np.int64(len(labels))
            + occurrences["document"].to_numpy()
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        term_indices, doc_indices = np.divmod(pair_keys, len(labels))
        counts, is_toxic = (
            np.minimum(counts, MAX_TERM_COUNT_PER_DOCUMENT),
            labels.to_numpy()[doc_indices],
        )
        sums = (
            np.bincount(term_indices, weights)
            for weights in (counts, counts * is_toxic, is_toxic)
        )
        yield [terms.dictionary, *sums]


def _build_feature_vectors(training_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return each example's ``label`` and ``features`` (length-normalized counts of ``terms``)."""

    def extract_vocabulary_terms(texts: pa.Array) -> list:
        occurrences, scales = _extract_terms(texts)
        matches = occurrences.filter(pc.field("term").isin(terms)).sort_by("document")
        offsets = lengths_to_offsets(
            np.bincount(matches["document"].to_numpy(), minlength=len(texts))
        )
        return [to_list_array(offsets, matches["term"].combine_chunks()), scales]

    terms_df = with_kernel_columns(
        training_df,
        [col("restored")],
        "terms array<string>, scale double",
        extract_vocabulary_terms,
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="counts"
    )
    scaler = Interaction(inputCols=["counts", "scale"], outputCol="features")
    return scaler.transform(vectorizer.transform(terms_df)).select("label", "features")


def _select_discriminative_terms(training_df: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most overrepresented in toxic documents, using a likelihood-ratio test."""
    count_cols = ("uses", "toxic", "toxic_documents")
    schema = ", ".join(["term string", *(f"{name} double" for name in count_cols)])
    partial_counts_df = map_partitions(
        training_df.select("restored", "label"), schema, _count_terms
    )
    counts_df = materialize(
        partial_counts_df.groupBy("term").sum(*count_cols).toDF("term", *count_cols)
    )
    base_rate = counts_df.selectExpr("sum(toxic) / sum(uses)").first()[0]
    if base_rate in (None, 0, 1):
        return []
    toxic_count = col("toxic")
    clean_count = col("uses") - col("toxic")
    log_likelihood_ratio = toxic_count * ln(
        toxic_count / (base_rate * col("uses"))
    ) + coalesce(
        clean_count * ln(clean_count / ((1 - base_rate) * col("uses"))), lit(0.0)
    )
    is_overrepresented = (toxic_count > base_rate * col("uses")) & (
        col("toxic_documents") > 1
    )
    significant_df = counts_df.filter(
        is_overrepresented & (log_likelihood_ratio >= MIN_LIKELIHOOD_RATIO_SCORE)
    )
    return [
        row.term
        for row in significant_df.orderBy(log_likelihood_ratio.desc(), "term").take(
            max_terms
        )
    ]


def _sample_training_labels(raw_labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash and return one ``label`` per id."""
    valid_df = raw_labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
    labels_df = summarize(valid_df, ["id"], label="max(label)")
    # Pre-filter to about 2 * max_rows, since the final selection runs in a single task.
    hash_bucket = pmod(xxhash64("id"), lit(max(labels_df.count(), 1)))
    return materialize(
        labels_df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "id")
        .limit(max_rows)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 500_000,
    max_terms: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on the labelled ones.

    Labels with a null id or a value other than 0 or 1 are ignored. An id with both labels counts
    as toxic. Examples are deduplicated by text and label so that duplicates can't bias the model.
    If either class is missing, the model predicts the smoothed toxic rate for every text.

    Args:
        docs: The corpus.
        labels: Training labels, with ``id_col`` and ``label_col``. Exclude any held-out labels.
        max_training_rows: Maximum number of labelled ids to train on, sampled by hash.
        max_terms: Maximum vocabulary size of the classifier.
        id_col: Join key between labels and documents; never used as a feature.
        text_col: The text column.
        label_col: The label column: 1 for toxic, 0 for clean.
    """
    char_model = CharacterModel.fit(docs, text_col=text_col)
    raw_labels_df = labels.select(
        named(id_col), named(label_col).try_cast("double")
    ).toDF("id", "label")
    sampled_labels_df = _sample_training_labels(raw_labels_df, max_training_rows)
    texts_df = docs.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    deduplicated_df = (
        texts_df.join(broadcast_if_small(sampled_labels_df), "id")
        .select("text", "label")
        .distinct()
    )
    training_df = materialize(restore_text(deduplicated_df, char_model).drop("text"))

    n_examples, n_toxic = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    terms = _select_discriminative_terms(training_df, max_terms)
    if not terms:
        prior_odds = (n_toxic + 1) / (n_examples - n_toxic + 9)
        return ToxicityModel(char_model, [], np.empty(0), float(np.log(prior_odds)))
    estimator = LogisticRegression(
        family="binomial",
        regParam=REG_PARAM / n_examples,
        standardization=False,
        maxIter=40,
    )
    lr_model = estimator.fit(materialize(_build_feature_vectors(training_df, terms)))
    return ToxicityModel(
        char_model, terms, lr_model.coefficients.toArray(), lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that the deobfuscated text is toxic.

    Scoring depends only on the text and needs no shuffle, so duplicates get the same score. Null
    or empty text scores the same as any text with no vocabulary terms. Text is never truncated.
    An existing ``score`` column is replaced. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        deobfuscated = map(
            broadcast_model.value.characters.decoder.restore, texts.to_pylist()
        )
        return [broadcast_model.value.score(pa.array(deobfuscated, pa.string()))]

    return with_kernel_columns(
        docs, [sanitize_text(text_col)], "score double", score_batch
    )
