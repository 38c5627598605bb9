import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from partpulse.llm.batches import sizes_to_bounds
from partpulse.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
    viterbi,
)
from partpulse.llm.queries import document_languages, language_model, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import frame

# Alphabets of three synthetic test languages.
ALPHABETS = {"front": "abcdeéfgh", "back": "ghrstuüvw", "east": "абвгдежз"}


def generate_passage(language, num_words, seed=0):
    return prose(random.Random(seed), num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_passage(name, 200, i + 1), name)
        for i, name in enumerate([*ALPHABETS] * 10)
    ]
    rows += [
        (100, None, "front"),
        (101, generate_passage("back", 50), None),
        (None, "123", "digits"),
    ]
    return fit_languages(
        frame(spark, rows, doc_id="bigint", text="string", lang="string")
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, texts).withColumn("lang_pred", lit(0))
    return identify_languages(docs, model).orderBy("doc_id").collect()


def total(scores, labels, penalty):
    switches = sum(a != b for a, b in pairwise(labels))
    return sum(row[label] for row, label in zip(scores, labels)) - penalty * switches


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5),
        min_size=1,
        max_size=4,
    ),
    st.integers(0, 6),
    st.integers(1, 8),
)
def test_viterbi_score_matches_brute_force(scores_by_doc, penalty, chunk_size):
    scores = np.array(sum(scores_by_doc, []), np.float32).reshape(-1, 3)
    bounds = sizes_to_bounds([len(doc_scores) for doc_scores in scores_by_doc])
    starts, labels = viterbi(scores, bounds, penalty, chunk_size)
    word_labels = np.repeat(labels, np.diff([*starts, len(scores)]))
    for doc_scores, predicted in zip(
        scores_by_doc, np.split(word_labels, bounds[1:-1])
    ):
        best_score = max(
            total(doc_scores, path, penalty)
            for path in product(range(3), repeat=len(doc_scores))
        )
        assert total(doc_scores, predicted, penalty) == best_score


@pytest.mark.parametrize("stretch", [1, 7, 512])
def test_viterbi_spans_are_independent_of_chunk_size(stretch):
    bounds = sizes_to_bounds([0, 1_500, 1, 547, 0, 2_000])
    scores = np.random.default_rng(0).uniform(-6, 0, (bounds[-1], 4)).astype(np.float32)
    unchunked = viterbi(scores, bounds, 10, stretch=len(scores))
    assert len(unchunked[0]) > 50
    assert np.array_equal(viterbi(scores, bounds, 10, stretch), unchunked)


def test_viterbi_propagates_best_label_across_chunks_of_tied_scores():
    scores = np.zeros((100, 2), np.float32)
    scores[0, 0] = -1
    starts, labels = viterbi(scores, sizes_to_bounds([90, 10]), 10, stretch=8)
    assert (starts.tolist(), labels.tolist()) == ([0, 90], [1, 0])


def test_mixed_language_spans_use_code_point_offsets(spark, model):
    parts = [
        f"😀 {generate_passage('east', 10)} 42 ",
        f"{generate_passage('back', 60)}\n",
        generate_passage("front", 15),
    ]
    _, row = predict_languages(spark, model, ["é", "".join(parts)])
    offsets = np.cumsum([0, *map(len, parts)])
    assert row.lang_spans == list(zip(offsets, offsets[1:], ["east", "back", "front"]))
    assert row.lang_pred == "back" and row.lang_score == pytest.approx(
        60 / 85, abs=0.05
    )


def test_single_foreign_word_starts_a_span_only_if_script_differs(spark, model):
    context = generate_passage("front", 20)
    texts = [f"{context} {word} {context}" for word in ("stüv", "жаб")]
    same_script, other_script = predict_languages(spark, model, texts)
    assert [span.lang for span in same_script.lang_spans] == ["front"]
    assert [span.lang for span in other_script.lang_spans] == ["front", "east", "front"]


def test_prediction_uses_full_text(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        [f"{generate_passage('front', 10_000)} {generate_passage('back', 20_000)}"],
    )
    assert row.lang_pred == "back"


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in predict_languages(
        spark, model, [*EDGE_CASE_TEXTS, "12 + 3", "́", "ไทย"] * 2
    ):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score, row.lang_spans) == ("und", 0, [])


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("en"))
    empty_model = fit_languages(empty_df)
    assert [
        (r.lang_pred, r.lang_score)
        for r in predict_languages(spark, empty_model, ["word"])
    ] == [("und", 0)]
    assert identify_languages(empty_df, empty_model).collect() == []


def test_filter_keeps_requested_languages_and_preserves_input_columns(spark, model):
    docs = documents(
        spark,
        [generate_passage("front", 20), generate_passage("east", 20), "1 2 3", None],
    )
    docs = docs.withColumns({"lang_score": lit(0), "row": lit("own")})
    assert (
        sorted(filter_by_language(docs, model).collect()) == sorted(docs.collect())[:2]
    )
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["east"]).collect()
    ] == [1]


def test_held_out_documents_are_predicted_without_label_leakage(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    joined_df = document_languages(spark, corpus_dir).join(docs, "doc_id")
    assert (
        joined_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.97
    )
    mislabelled_df = joined_df.withColumn("lang", expr("if(held_out, 'xx', lang)"))
    assert (
        language_model(mislabelled_df).gram_scores == language_model(docs).gram_scores
    ).all()
