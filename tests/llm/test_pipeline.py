import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from partpulse.llm.queries import read_table
from partpulse.sources.scratch import materialize


def write_corpus(output_dir, corpus_dir, rows):
    schema = pq.read_schema(f"{corpus_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / "documents.parquet")
    shutil.copyfile(f"{corpus_dir}/labels.parquet", output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, corpus_dir, tmp_path):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    clean_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    text = next(
        r["text"]
        for r in rows
        if r["doc_id"] in clean_ids and 2_000 < r["n_chars"] < 4_000
    )
    # Synthetic test data: duplicates and deliberately corrupted text.
    injected = {
        -1: text,
        9001: text,
        9002: f"{text} Thanks.",
        9003: "Spam " * 300,
        9004: None,
    }
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()] * 2
    data_dir = write_corpus(tmp_path, corpus_dir, rows)

    docs, ids_by_stage = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        docs = materialize(result_df)
        ids_by_stage[name] = [row.doc_id for row in docs.collect()]
    assert 9003 not in ids_by_stage["quality"] and 9004 not in ids_by_stage["language"]
    assert len(clean_ids - set(ids_by_stage["language"])) <= 0.01 * len(clean_ids)
    assert {9001, 9002} <= set(ids_by_stage["language"])
    assert [
        doc_id for doc_id in ids_by_stage["near_duplicates"] if doc_id in injected
    ] == [-1]
    packed_df = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(
        ids_by_stage["near_duplicates"]
    )


def test_handles_empty_input(spark, corpus_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, corpus_dir, [])).collect()
        == []
    )
