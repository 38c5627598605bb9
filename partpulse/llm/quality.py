"""Text quality classification with gradient-boosted trees over document-level statistics."""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from partpulse.llm.batches import flatten_bytes, with_computed_columns
from partpulse.llm.boosting import BoostedTrees, fit_trees
from partpulse.llm.sampling import sample
from partpulse.llm.words import Shingles, build_shingles, split_words

THRESHOLD = 0.7

# Each byte class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "letter": (ascii_lowercase + ascii_uppercase).encode() + bytes(range(0x80, 0x100)),
    "digit": digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "stop": b".,;:",
    "exclamation": b"!?",
    "bracket": b"()<>[]{}",
    "symbol": b"#$%&*+=@\\^_|~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
_NGRAM_SIZES = (1, 2, 5)

STATISTICS = (
    "log_bytes",
    "byte_entropy",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    *(
        f"{metric}_{n}_gram_share"
        for n in _NGRAM_SIZES
        for metric in ("repeated", "top")
    ),
)


def with_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a column for each feature in ``STATISTICS``. All are 0 for null or empty text."""
    schema = dict.fromkeys(STATISTICS, "double")
    return with_computed_columns(
        documents, schema, lambda texts: _compute_statistics(texts).T, text_column
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Train a quality classifier on at most ``max_examples`` documents labeled 0 or 1.

    Other label values and labels with no matching document are ignored, and rows are deduplicated.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    texts = documents.select(id_column, text_column).toDF("id", "text")
    sampled_labels = sample(
        valid_labels.join(texts, "id", "left_semi"), max_examples, "id"
    )
    examples = (
        with_statistics(texts.join(broadcast(sampled_labels), "id"))
        .drop("text")
        .distinct()
    )
    table = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    features = np.stack([table[name].to_numpy() for name in STATISTICS], axis=1)
    return fit_trees(features, table["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: BoostedTrees, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1. Null text is treated as empty."""

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return (model.predict(_compute_statistics(texts)),)

    return with_computed_columns(
        documents, {"quality_score": "double"}, predict_batch, text_column
    )


def filter_by_quality(
    documents: DataFrame,
    model: BoostedTrees,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score at least ``threshold``, preserving the input schema."""
    nested_df = documents.select(
        struct("*").alias("row"), col(text_column).alias("text")
    )
    return (
        score_quality(nested_df, model)
        .filter(col("quality_score") >= threshold)
        .select("row.*")
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``STATISTICS`` order."""
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.stack(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets.tolist())]
    )
    freqs = counts / np.maximum(sizes, 1)[:, None]
    features = [
        np.log1p(sizes),
        -(freqs * np.log2(np.where(counts, freqs, 1))).sum(axis=1),
    ]
    for byte_class in _BYTE_CLASSES.values():
        features.append(counts[:, list(byte_class)].sum(axis=1) / np.maximum(sizes, 1))

    words = split_words(data, offsets)
    word_counts = np.diff(words.bounds)
    word_lengths = np.fromiter(map(len, words.distinct), np.int64)[words.codes]
    features.append(np.log1p(word_counts))
    for values in (word_lengths, word_lengths <= 3, word_lengths > 20):
        features.append(
            _reduce_segments(np.add, values, words.bounds) / np.maximum(word_counts, 1)
        )
    hashes = words.hashes()
    for n in _NGRAM_SIZES:
        features += _compute_repetition_ratios(build_shingles(hashes, words.bounds, n))
    return np.stack(features, axis=1)


def _compute_repetition_ratios(ngrams: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of each text's n-grams that repeat any n-gram, and the most frequent one."""
    total = np.maximum(_reduce_segments(np.add, ngrams.counts, ngrams.bounds), 1)
    repeats = (
        _reduce_segments(op, ngrams.counts - 1, ngrams.bounds)
        for op in (np.add, np.maximum)
    )
    return tuple(count / total for count in repeats)


def _reduce_segments(
    op: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values between consecutive ``offsets`` with ``op``. Empty segments yield 0."""
    result = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = op.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return result
