from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from partpulse.llm.batches import map_groups, slice_batch, with_computed_columns
from partpulse.llm.sampling import sample, sample_per_class
from partpulse.llm.words import word_shingles


@given(
    st.lists(st.none() | st.text("aAbÄä \n ", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_counts_match_word_ngram_counts(texts, width):
    shingles = word_shingles(pa.array(["skipped", *texts], pa.string())[1:], width)
    for row_idx, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        positions = range(max(len(words) - width + 1, bool(words)))
        expected = Counter(tuple(words[i : i + width]) for i in positions)
        counts = shingles.counts[
            shingles.bounds[row_idx] : shingles.bounds[row_idx + 1]
        ]
        assert sorted(counts) == sorted(expected.values())


def test_slice_batch_limits_size_without_splitting_rows():
    texts = ["x" * 3_000, None, "y" * 50_000, *["z"] * 100]
    parts = [
        part[0].to_pylist()
        for part in slice_batch(pa.record_batch({"text": texts}), 10_000)
    ]
    assert sum(parts, []) == texts
    assert len(parts) > 2 and all(
        sum(len(t or "") for t in part[:-1]) < 10_000 for part in parts
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(1_000).selectExpr("bigint(sqrt(id)) AS key")

    def count_by_key(batch):
        return np.unique(batch["key"], return_counts=True)

    result_df = map_groups(df, {"key": "bigint", "n": "bigint"}, count_by_key, "key")
    assert sorted(result_df.collect()) == sorted(df.groupBy("key").count().collect())


def test_filter_on_computed_column_evaluates_udf_once(spark, capsys):
    df = spark.range(5).selectExpr("id", "'old' AS twice", "1 AS `odd.name`")
    result_df = with_computed_columns(
        df, {"twice": "bigint"}, lambda ids: (2 * ids.to_numpy(),), "id"
    )
    assert result_df.filter("twice > 6").collect() == [(4, 8, 1)]
    result_df.filter("twice > 6").explain()
    assert capsys.readouterr().out.count("ArrowEval") == 1


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id", "if(id < 5, 'rare', if(id < 9, NULL, 'hot')) AS c"
    )
    sampled = sample(df, 200, "id").collect()
    assert (
        len(sampled) == 200
        and sampled == sample(df.repartition(5), 200, "id").collect()
    )
    assert sample(df, 3_000, "id").count() == 3_000
    per_class = sample_per_class(df, 200, "id", "c").collect()
    assert Counter(row.c for row in per_class) == {"rare": 5, "hot": 200}
    with pytest.raises(ValueError, match="more than"):
        sample_per_class(df, 1, "c", "id")
