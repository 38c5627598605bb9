from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from partpulse.jobs.archive import snapshot_archive_load
from partpulse.session import run_concurrently
from partpulse.sources import store as store_module
from partpulse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from partpulse.sources.store import Dataset, Store
from partpulse.sources.tables import MissingColumnError, InputTables
from partpulse.streaming.revenue import daily_revenue_stream
from tests.support import (
    SimulatedFailure,
    add_table_file,
    assert_matches_statement,
    to_multiset,
    collect,
    list_data_files,
    frame,
    write_tables,
)

NUMBERS_DATASET = Dataset(
    "numbers", {"part": "bigint", "value": "bigint"}, partition_by="part"
)


def write(store, rows, partitions=None, **metadata):
    with store.revise(**metadata) as revision:
        revision.replace(
            NUMBERS_DATASET,
            frame(store.spark, rows, **NUMBERS_DATASET.columns),
            partitions,
        )


def add_file_missing_column(input_dir, table, column):
    """Add a Parquet file without ``column``, named so that it is listed last."""
    table_dir = Path(input_dir, f"{table}.parquet")
    arrow_table = pq.read_table(next(table_dir.iterdir()))
    pq.write_table(arrow_table.drop_columns([column]), table_dir / "the last.parquet")


@pytest.mark.parametrize(
    ("job", "table", "column", "other_files"),
    [
        (snapshot_archive_load, "shipping_versions", "vendor_id", 2),
    ],
)
def test_missing_column_in_any_file_fails_job_before_writing(
    spark, tmp_path, output_dir, job, table, column, other_files
):
    input_dir = write_tables(tmp_path / "input", {})
    for _ in range(other_files):
        add_table_file(input_dir, table, [])
    assert InputTables(spark, input_dir)[table].isEmpty()
    add_file_missing_column(input_dir, table, column)
    with pytest.raises(
        MissingColumnError, match=f"last.* {table}.parquet lacks .* {column}"
    ):
        job(spark, input_dir, output_dir)
    assert not list_data_files(output_dir)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="promotions"):
        InputTables(spark, str(tmp_path))["promotions"]


def test_reads_partitioned_tables_with_extra_or_uppercase_columns(spark, tmp_path):
    arrow_table = pa.table({"MPN": ["A"], "manufacturer_id": [3], "note": ["unused"]})
    pq.write_to_dataset(
        arrow_table, tmp_path / "product_source.parquet", ["manufacturer_id"]
    )
    InputTables(spark, str(tmp_path)).register_views("product_source")
    assert collect(spark.sql("SELECT * FROM product_source")) == [("A", 3)]


def test_reads_catalog_tables_with_amounts_as_doubles(spark, awkward_dir):
    lines = InputTables(spark, awkward_dir)["revenue_lines"]
    spark.sql("CREATE DATABASE retail")
    double_amounts_df = lines.withColumn(
        "gross_revenue", lines.gross_revenue.cast("double")
    )
    double_amounts_df.write.format("orc").saveAsTable("retail.revenue_lines")
    daily_revenue = daily_revenue_stream(spark, "catalog:retail")
    assert_matches_statement(daily_revenue, "daily_revenue_stream", awkward_dir)

    lines.write.saveAsTable("retail.recipients")
    with pytest.raises(MissingColumnError, match="retail.recipients lacks"):
        InputTables(spark, "catalog:retail")["recipients"]


def test_intermediate_results_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)

    files_before = list_data_files(tmp_path)
    with scratch_scope(spark):
        run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert list_data_files(tmp_path) > files_before
    assert list_data_files(tmp_path) == files_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(
    spark, output_dir
):
    store = Store(spark, output_dir, "table")
    assert store.read(NUMBERS_DATASET).isEmpty()
    write(store, [(1, 10), (2, 20), (3, 30), (None, 0)])
    replaced_paths = store.paths(NUMBERS_DATASET, [2, 3])
    write(store, [(2, 21)], partitions=[2, 3], step="second")

    reopened = Store(spark, output_dir, "table")
    assert to_multiset(reopened.read(NUMBERS_DATASET).collect()) == to_multiset(
        [(1, 10), (2, 21), (None, 0)]
    )
    assert collect(reopened.read(NUMBERS_DATASET, [None])) == [(None, 0)]
    assert reopened.notes == {"step": "second"}
    assert reopened.unused_paths() == [
        *replaced_paths,
        f"{store.root}/_index/000000000001.json",
    ]


def test_failed_revision_is_rolled_back(spark, output_dir):
    store = Store(spark, output_dir, "table")
    write(store, [(1, 10)], step=1)
    files_before = list_data_files(output_dir)
    with pytest.raises(SimulatedFailure), store.revise(step=2) as revision:
        revision.replace(
            NUMBERS_DATASET, frame(spark, [(1, 11)], **NUMBERS_DATASET.columns)
        )
        raise SimulatedFailure
    for reader in (store, Store(spark, output_dir, "table")):
        assert (collect(reader.read(NUMBERS_DATASET)), reader.notes) == (
            [(1, 10)],
            {"step": 1},
        )
    assert list_data_files(output_dir) == files_before


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, output_dir):
    first_writer = Store(spark, output_dir, "table")
    stale_writer = Store(spark, output_dir, "table")
    write(first_writer, [(1, 10)])
    with pytest.raises(FileExistsError):
        write(stale_writer, [(1, 11)])
    assert collect(Store(spark, output_dir, "table").read(NUMBERS_DATASET)) == [(1, 10)]


def test_appends_are_compacted_when_limit_is_exceeded(spark, output_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 2)
    store = Store(spark, output_dir, "table")
    for value in range(3):
        with store.revise() as revision:
            revision.append(
                NUMBERS_DATASET,
                frame(spark, [(1, value)], **NUMBERS_DATASET.columns),
                [1],
            )
    assert sorted(collect(store.read(NUMBERS_DATASET))) == [(1, 0), (1, 1), (1, 2)]
    assert len(store.paths(NUMBERS_DATASET)) == 1
