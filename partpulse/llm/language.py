"""Span-level language identification.

A word's script determines its candidate languages, and its character n-grams score those
candidates. The Viterbi algorithm then finds the highest-scoring label sequence, with a penalty for
each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from partpulse.llm.batches import flatten_bytes, map_slices, with_computed_columns
from partpulse.llm.sampling import sample_per_class
from partpulse.llm.words import mix64, split_words

UNDETERMINED = "und"

# Code point ranges by script. All other letters are assigned to a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

# Feature layout: n-gram hash buckets, followed by one feature per script.
_NGRAM_BUCKETS = 1 << 17
_NUM_FEATURES = _NGRAM_BUCKETS + len(SCRIPT_RANGES) + 1
_MAX_NGRAM_LENGTH = 4
_LETTER, _MARK, _SPACE = 1, 2, 3

# A language is a candidate for a script if at least this fraction of its words use that script.
_SCRIPT_SHARE = 0.01
# Weight of the all-language background distribution in each language's n-gram distribution.
_SMOOTHING = 0.01
# Cap on one word's evidence against a candidate, so that a name or link cannot force a switch.
_WORD_EVIDENCE = 6.0
_NON_CANDIDATE_SCORE = -1_000.0
# Size budget per slice: bytes of text times the number of languages.
_SLICE_CELLS = 8 << 20
_WORD_BATCH_SIZE = 8_192
_SEGMENT_WORDS = 512

_RESULT_SCHEMA = {
    "lang_pred": "string",
    "lang_score": "double",
    "lang_spans": "array<struct<start:bigint,end:bigint,lang:string>>",
}


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per language and n-gram bucket, and candidate languages per script."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    candidates: np.ndarray

    def score_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language scores (normalized to a maximum of 0) and letter count."""
        scores, letter_counts = zip(
            *map(self._score_spelling, _iter_word_features(words))
        )
        return np.concatenate(scores), np.concatenate(letter_counts)

    def _score_spelling(self, features: "_Spelling") -> tuple[np.ndarray, np.ndarray]:
        log_likelihoods = [
            np.bincount(features.owners, scores[features.grams], len(features.letters))
            for scores in self.gram_scores
        ]
        # Each letter appears in n-grams of every length, so the raw sum overcounts the evidence.
        is_candidate = self.candidates[features.scripts]
        scores = np.where(
            is_candidate, np.stack(log_likelihoods, axis=1) / _MAX_NGRAM_LENGTH, -np.inf
        )
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -_WORD_EVIDENCE)
        return (
            np.where(is_candidate, scores, _NON_CANDIDATE_SCORE).astype(np.float32),
            features.letters,
        )


def fit_languages(
    documents: DataFrame,
    max_per_language: int = 2_000,
    label_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on up to ``max_per_language`` full texts for each of at most 256 languages.

    Rows with no label or no letters are ignored. If none remain, the model always predicts ``und``.
    """
    labelled_df = documents.select(id_column, label_column, text_column).toDF(
        "id", "label", "text"
    )
    sampled_df = sample_per_class(
        labelled_df, max_per_language, "id", "label"
    ).repartition("id")
    schema = {"label": "string", "feature": "int", "n": "bigint"}
    counts_df = (
        map_slices(sampled_df, schema, _count_features)
        .groupBy("label", "feature")
        .sum("n")
    )
    labels, feature_ids, totals = counts_df.toArrow().columns
    languages = sorted(labels.unique().to_pylist()) or [UNDETERMINED]
    count_matrix = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    count_matrix[
        pc.index_in(labels, pa.array(languages)).to_numpy(), feature_ids.to_numpy()
    ] = totals
    ngram_probs, script_probs = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in np.hsplit(count_matrix, [_NGRAM_BUCKETS])
    )
    background = ngram_probs.mean(axis=0) + _SMOOTHING / _NGRAM_BUCKETS
    candidates = (script_probs >= _SCRIPT_SHARE).T
    # If a script has no candidate languages, allow all of them.
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        tuple(languages), np.log(ngram_probs + _SMOOTHING * background), candidates
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``lang_score``, computed over each full text.

    Spans cover the text and use zero-based, end-exclusive code point offsets. A language's score is
    its share of the letters, with each span weighted by its label confidence. The prediction is the
    highest-scoring language, with ties broken alphabetically. Null texts and texts without letters
    get ``und``, a score of 0 and no spans.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        documents,
        _RESULT_SCHEMA,
        lambda texts: _identify_batch(broadcast_model.value, switch_penalty, texts),
        text_column,
        slice_bytes=_SLICE_CELLS // max(len(model.languages), 4),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` with a score of at least ``min_score``.

    By default, all of the model's languages are accepted.
    """
    target_languages = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    nested_df = documents.select(
        struct("*").alias("row"), col(text_column).alias("text")
    )
    is_accepted = col("lang_pred").isin(target_languages) & (
        col("lang_score") >= min_score
    )
    return identify_languages(nested_df, model).filter(is_accepted).select("row.*")


def viterbi(
    scores: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    stretch: int = _SEGMENT_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and label of each span in each text's best label sequence.

    ``stretch`` is the segment length in words. It affects only the number of vectorized steps.
    """
    score_gaps = _compute_path_score_gaps(scores, bounds, penalty, stretch)
    lengths = np.diff(bounds)
    is_span_start = np.roll(score_gaps < -penalty, 1, axis=0)
    text_starts = bounds[:-1][lengths > 0]
    ends = bounds[1:][lengths > 0]
    is_span_start[text_starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(is_span_start), dtype=np.int32)[:, None]
    )
    spans = [np.empty((2, 0), np.int64)]
    while len(ends):
        labels = score_gaps[ends - 1].argmax(axis=1)
        starts = backpointers[ends - 1, labels]
        spans.append(np.stack([starts, labels]))
        text_starts, ends = (
            text_starts[starts > text_starts],
            starts[starts > text_starts],
        )
    starts, labels = np.hstack(spans)
    return np.sort(starts), labels[np.argsort(starts)]


def _compute_path_score_gaps(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, stretch: int
) -> np.ndarray:
    """Return the best path score per word and label, relative to the best path to that word.

    Words are split into segments that are processed in parallel, each as if it started a text. Each
    segment is then recomputed from the previous segment's true final state until it converges to
    its first-pass values. This is exact and usually takes only a few words. See Maleki, Musuvathi
    and Mytkowicz, "Parallelizing Dynamic Programming Through Rank Convergence" (2014).
    """

    def advance_state(prev_state: np.ndarray, positions: np.ndarray) -> np.ndarray:
        path_scores = np.maximum(prev_state, -penalty) + scores.take(positions, axis=0)
        return path_scores - path_scores.max(axis=1, keepdims=True)

    def get_next_segment_start(positions: np.ndarray) -> np.ndarray:
        return (positions // stretch + 1) * stretch

    is_text_start = np.zeros(len(scores) + 1, bool)
    is_text_start[bounds] = True
    score_gaps = np.empty_like(scores)
    state = np.zeros_like(scores[::stretch])
    for step in range(min(stretch, len(scores))):
        positions = np.arange(step, len(scores), stretch)
        state = state[: len(positions)]
        state[is_text_start[positions]] = 0
        score_gaps[positions] = state = advance_state(state, positions)

    positions, ends = get_next_segment_start(bounds[:-1]), bounds[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        state = advance_state(score_gaps[positions - 1], positions)
        converged = (state == score_gaps[positions]).all(axis=1)
        score_gaps[positions] = state
        positions = np.where(
            converged, get_next_segment_start(positions), positions + 1
        )
    return score_gaps


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> tuple:
    data, text_bounds = flatten_bytes(texts)
    words = split_words(data, text_bounds)
    vocab_scores, vocab_letter_counts = model.score_words(words.distinct)
    scored_positions = np.flatnonzero(vocab_letter_counts[words.codes])
    word_ids = words.codes[scored_positions]
    bounds = scored_positions.searchsorted(words.bounds)
    scores = vocab_scores.take(word_ids, axis=0)
    starts, labels = viterbi(scores, bounds, penalty)

    text_indices = bounds.searchsorted(starts, "right") - 1
    span_scores = np.add.reduceat(scores, starts, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(labels)), labels] / likelihoods.sum(axis=1)
    letter_counts = np.add.reduceat(vocab_letter_counts[word_ids], starts)
    lang_shares = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        lang_shares,
        (text_indices, labels),
        confidence
        * letter_counts
        / np.bincount(text_indices, letter_counts)[text_indices],
    )
    lang_names = np.array([*model.languages, UNDETERMINED], object)
    predictions = lang_names[
        np.where(np.diff(bounds) > 0, lang_shares.argmax(axis=1), -1)
    ]
    prediction_scores = np.where(
        predictions == UNDETERMINED, 0, np.minimum(lang_shares.max(axis=1), 1)
    )

    text_starts, text_ends = text_bounds[text_indices], text_bounds[text_indices + 1]
    span_starts = np.where(
        starts == bounds[text_indices],
        text_starts,
        words.starts[scored_positions[starts]],
    )
    span_ends = np.minimum(np.append(span_starts, len(data))[1:], text_ends)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts, span_starts, span_ends = (
        offsets - continuation_offsets.searchsorted(offsets)
        for offsets in (text_starts, span_starts, span_ends)
    )
    fields = (
        span_starts - text_starts,
        span_ends - text_starts,
        pa.array(lang_names[labels], pa.string()),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return (
        predictions,
        prediction_scores,
        pa.ListArray.from_arrays(starts.searchsorted(bounds), spans),
    )


def _count_features(parts: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_NUM_FEATURES))
    for batch in parts:
        for label in batch["label"].unique().to_pylist():
            words = split_words(
                *flatten_bytes(batch["text"].filter(pc.equal(batch["label"], label)))
            )
            remaining_counts = np.bincount(words.codes)
            for features in _iter_word_features(words.distinct):
                word_counts, remaining_counts = np.split(
                    remaining_counts, [len(features.letters)]
                )
                script_features = _NGRAM_BUCKETS + features.scripts
                has_letters = features.letters > 0
                counts[label] += np.bincount(
                    features.grams, word_counts[features.owners], _NUM_FEATURES
                )
                counts[label] += np.bincount(
                    script_features, word_counts * has_letters, _NUM_FEATURES
                )
    for label, totals in counts.items():
        feature_ids = np.flatnonzero(totals)
        yield [label] * len(feature_ids), feature_ids, totals[feature_ids].astype(
            np.int64
        )


class _Spelling(NamedTuple):
    """Letter count and first-letter script per word; hash bucket and word index per n-gram."""

    letters: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray
    owners: np.ndarray


def _iter_word_features(words: Sequence[bytes]) -> Iterator[_Spelling]:
    """Featurize words in batches, since n-grams use about 100 times the memory of the text."""
    starts = range(0, max(len(words), 1), _WORD_BATCH_SIZE)
    return (
        _featurize_words(words[start : start + _WORD_BATCH_SIZE]) for start in starts
    )


def _featurize_words(words: Sequence[bytes]) -> _Spelling:
    """Featurize lowercased, space-padded words, ignoring digits, punctuation and symbols."""
    char_classes, script_table = _build_character_tables()
    padded_text = b" ".join([b"", *words, b""]).decode(errors="replace").lower()
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    code_points = code_points[char_classes[code_points] > 0]
    char_to_word = np.cumsum(char_classes[code_points] == _SPACE) - 1
    letter_positions = np.flatnonzero(char_classes[code_points] == _LETTER)
    letter_counts = np.bincount(char_to_word[letter_positions], minlength=len(words))
    first_letter_positions = letter_positions[
        (np.cumsum(letter_counts) - letter_counts)[letter_counts > 0]
    ]
    scripts = np.zeros(len(words), np.int64)
    scripts[letter_counts > 0] = script_table[code_points[first_letter_positions]]

    hashes = mix64(code_points.astype(np.uint64))
    ngram_hashes = [hashes[letter_positions]]
    word_indices = [char_to_word[letter_positions]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + code_points[offset:])
        ngram_to_word = char_to_word[: len(hashes)]
        within_word = (ngram_to_word == char_to_word[offset - 1 : -1]) & (
            letter_counts[ngram_to_word] > 0
        )
        ngram_hashes.append(hashes[within_word])
        word_indices.append(ngram_to_word[within_word])
    buckets = (np.concatenate(ngram_hashes) % _NGRAM_BUCKETS).astype(np.int32)
    return _Spelling(letter_counts, scripts, buckets, np.concatenate(word_indices))


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for class (letter, combining mark or space) and script."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in range(0x110000)
    )
    char_classes = np.fromiter(
        (class_by_category.get(category, 0) for category in categories), np.uint8
    )
    char_classes[ord(" ")] = _SPACE
    script_table = np.full(len(char_classes), len(SCRIPT_RANGES), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    return char_classes, script_table
