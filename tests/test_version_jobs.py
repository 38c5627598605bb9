from partpulse.jobs.archive import read_archived, snapshot_archive_load
from partpulse.jobs.price_history import HISTORY, merge_versions, product_price_history
from partpulse.operators.baselines import filter_commits
from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.store import Store
from partpulse.sources.tables import InputTables
from tests.support import (
    assert_matches_statement,
    to_multiset,
    list_data_files,
    stopped_at,
)


def test_archive_load_resumes_without_rewriting_completed_versions(
    spark, awkward_dir, output_dir
):
    with stopped_at(HadoopFileSystem, "publish", call=2):
        snapshot_archive_load(spark, awkward_dir, output_dir, versions_per_step=3)
    completed_files = read_archived(spark, output_dir, "product", 10).inputFiles()
    assert completed_files and read_archived(spark, output_dir, "product", 12).isEmpty()

    manifest = snapshot_archive_load(spark, awkward_dir, output_dir)
    assert_matches_statement(manifest, "snapshot_archive_load", awkward_dir)
    archived_df = read_archived(spark, output_dir, "product", 10)
    assert archived_df.inputFiles() == completed_files
    source_df = InputTables(spark, awkward_dir)["product_versions"].filter(
        "version_no = 10"
    )
    assert to_multiset(archived_df.collect()) == to_multiset(source_df.collect())

    files_before = list_data_files(output_dir)
    snapshot_archive_load(spark, awkward_dir, output_dir)
    assert list_data_files(output_dir) == files_before


def test_price_history_handles_out_of_order_versions(spark, awkward_dir, output_dir):
    tables = InputTables(spark, awkward_dir)
    store = Store(spark, output_dir, "product_price_history")
    commits = filter_commits(tables["table_commits"], table="product")
    for versions in ([11, 12], [16, 17, 12], [14, 19], [9, 18, 15], [10]):
        merge_versions(store, tables["product_versions"], commits, versions)
    assert_matches_statement(store.read(HISTORY), "product_price_history", awkward_dir)

    files_before = list_data_files(output_dir)
    product_price_history(spark, awkward_dir, output_dir)
    assert list_data_files(output_dir) == files_before


def test_incremental_merge_preserves_closed_periods_and_needs_no_old_commits(
    spark, awkward_dir, output_dir
):
    tables = InputTables(spark, awkward_dir)
    store = Store(spark, output_dir, "history")
    products = tables["product_versions"]
    commits = filter_commits(tables["table_commits"], table="product")
    merge_versions(store, products, commits, [9, 10, 11, 12, 14, 15])
    closed_period_paths = store.paths(HISTORY, [10, 15])
    merge_versions(store, products, commits.filter("version_no > 15"), [16, 17, 18, 19])
    assert store.paths(HISTORY, [10, 15]) == closed_period_paths
    assert_matches_statement(store.read(HISTORY), "product_price_history", awkward_dir)
