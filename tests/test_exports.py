"""Tests for the output that downstream readers see after a job is rerun or fails and is retried."""

import pytest
from partpulse.jobs.repair import catalog_repair_load
from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.tables import InputTables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_statement,
    list_data_files,
    frame,
    stopped_at,
    write_tables,
)
from tests.test_contact_center_jobs import make_contact
from tests.tiny_catalog import make_product_versions, write_catalog


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("one_of_each")
    return write_catalog(
        path,
        make_product_versions(1, 1, "1", "2"),
        agent_activity=[make_contact(1, 7, 1, 1)],
    )


def test_repair_load_uses_earlier_versions_no_longer_in_input(
    spark, tmp_path, output_dir
):
    rows = generate_edge_case_tables(seed=4)["product_versions"]

    def write_input(name, version_filter):
        filtered_rows = [row for row in rows if version_filter(row["version_no"])]
        return write_tables(tmp_path / name, {"product_versions": filtered_rows})

    catalog_repair_load(
        spark, write_input("early", lambda version: version < 15), output_dir
    )
    early_files = list_data_files(output_dir)
    late_dir = write_input("late", lambda version: version >= 15)
    for failing_call in (
        2,
        len({row["version_no"] for row in rows if row["version_no"] >= 15}) + 1,
    ):
        with stopped_at(HadoopFileSystem, "publish", failing_call):
            catalog_repair_load(spark, late_dir, output_dir)
    repaired_df = catalog_repair_load(spark, late_dir, output_dir)
    assert_matches_statement(
        repaired_df, "catalog_repair_load", write_input("all", lambda version: True)
    )
    assert early_files < list_data_files(output_dir)

    export_dir = f"{output_dir}/catalog_repair_load"
    assert (
        InputTables(spark, export_dir)["product_versions"].count()
        == repaired_df.count()
    )
    quarantine_df = spark.read.parquet(f"{export_dir}/quarantine.parquet")
    assert (
        quarantine_df.count()
        == repaired_df.filter("size(faulty_columns) > 0").count()
        > 0
    )
