import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from partpulse.llm.boosting import fit_trees
from partpulse.llm.quality import (
    STATISTICS,
    fit_quality,
    filter_by_quality,
    score_quality,
    with_statistics,
)
from partpulse.llm.queries import document_quality, quality_model, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import frame


def make_labelled_df(spark, rows):
    return frame(spark, rows, doc_id="bigint", quality="int")


def reference_tree_prediction(model, row):
    margin = model.bias
    num_internal_nodes = model.features.shape[1]
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < num_internal_nodes:
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - num_internal_nodes]
    return 1 / (1 + math.exp(-margin))


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 0] * features[:, 1] > 0.05).astype(int)
    model = fit_trees(features[:3_000], labels[:3_000])
    assert ((model.predict(features[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.95
    assert model.predict(features[:50]) == pytest.approx(
        [reference_tree_prediction(model, r) for r in features[:50]]
    )


def test_single_class_and_constant_features_predict_base_rate():
    assert fit_trees(np.zeros((50, 3)), np.ones(50)).predict(np.eye(3)).min() > 0.95
    assert fit_trees(np.zeros((50, 3)), np.arange(50) % 2).predict(
        np.eye(3)
    ) == pytest.approx(0.5)


def test_statistics_match_hand_computed_values(spark):
    texts = [None, "", "Go go go! go", " "]
    null, empty, short, blank = (
        with_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (
        {null[name] for name in STATISTICS}
        == {empty[name] for name in STATISTICS}
        == {0}
    )
    assert (short.upper_case_share, short.exclamation_share) == (1 / 12, 1 / 12)
    assert (short.mean_word_bytes, short.repeated_1_gram_share) == (9 / 4, 1 / 4)
    assert (blank.space_share, blank.log_words) == (1, 0)


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(2)
    clean_texts = [prose(rng, rng.randint(20, 400)) for _ in range(60)]
    # Synthetic test data: deliberately corrupted text.
    corrupted_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:30]]
    labels = [(i, int(i < 60)) for i in range(90)]
    labels += [(0, 1), (1, None), (None, 0), (999, 0), (2, 7)]
    model = fit_quality(
        documents(spark, clean_texts + corrupted_texts), make_labelled_df(spark, labels)
    )

    texts = [
        prose(rng, 100),
        f"{prose(rng, 2_000)} {' '.join(corrupted_texts * 10)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumns(
        {"quality_score": lit("own"), "row": lit(1)}
    )
    scores = [
        row.quality_score
        for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]
    assert scores[0] > 0.9 and scores[1] < 0.5 and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)
    expected = [row for row in docs.collect() if scores[row.doc_id] >= 0.7]
    assert sorted(filter_by_quality(docs, model).collect()) == expected


def test_empty_training_set_predicts_neutral_score(spark):
    model = fit_quality(documents(spark, []), make_labelled_df(spark, []))
    assert score_quality(documents(spark, ["text"]), model).first().quality_score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_documents_are_predicted_without_label_leakage(spark, corpus_dir):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    joined_df = document_quality(spark, corpus_dir).join(labels, "doc_id")
    accuracy_df = (
        joined_df.filter("held_out")
        .groupBy("quality")
        .agg(expr("avg(int(quality = predicted))"))
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) >= 0.9
    mislabelled_df = joined_df.withColumn(
        "quality", expr("if(held_out, 1 - quality, quality)")
    )
    assert (
        quality_model(docs, mislabelled_df).leaves == quality_model(docs, labels).leaves
    ).all()
