"""Snapshot archive partitioned by version, so each table version can be read independently."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from partpulse.operators.snapshots import list_versions
from partpulse.sources.schemas import SCHEMAS
from partpulse.sources.store import Dataset, Store
from partpulse.sources.tables import InputTables

# Product ID column of each archived table, keyed by the table's name in the commit log.
_PRODUCT_ID_COLUMNS = {"product": "id", "shipping": "product_id"}

# Each version arrives in separate files, so it can be copied without a shuffle.
ARCHIVES = {
    table: Dataset(table, SCHEMAS[f"{table}_versions"], "version_no", regroup=False)
    for table in _PRODUCT_ID_COLUMNS
}


def snapshot_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    versions_per_step: int = 8,
) -> DataFrame:
    """Archive any missing product and shipping versions and return the manifest.

    Each batch of versions is committed separately, so a restart resumes after the last commit.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output_dir, "snapshot_archive")
    commits_df = tables["table_commits"]
    source_dfs = {table: tables[f"{table}_versions"] for table in ARCHIVES}
    for table, df in source_dfs.items():
        archive = ARCHIVES[table]
        missing_versions = [
            v for v in list_versions(df) if not store.paths(archive, [v])
        ]
        for start in range(0, len(missing_versions), versions_per_step):
            batch = missing_versions[start : start + versions_per_step]
            with store.revise() as revision:
                revision.replace(
                    archive, df.filter(col("version_no").isin(batch)), batch
                )
    return _build_manifest(store, commits_df)


def read_archived(
    spark: SparkSession, output_dir: str, table: str, version: int
) -> DataFrame:
    """Read one version of ``product`` or ``shipping`` without opening other versions' files."""
    return Store(spark, output_dir, "snapshot_archive").read(ARCHIVES[table], [version])


def _build_manifest(store: Store, commits_df: DataFrame) -> DataFrame:
    """Count the archived rows and products per version and reconcile with the commit log."""
    archived_dfs = (
        store.read(ARCHIVES[table]).selectExpr(
            f"'{table}' AS source_table", "version_no", f"{column} AS product"
        )
        for table, column in _PRODUCT_ID_COLUMNS.items()
    )
    join_keys = ["source_table", "version_no"]
    counts_df = (
        reduce(DataFrame.union, archived_dfs)
        .groupBy(*join_keys)
        .agg(count("*").alias("row_count"), count_distinct("product").alias("products"))
    )
    table_commits_df = commits_df.filter(col("source_table").isin(*ARCHIVES))
    return counts_df.join(table_commits_df, join_keys, "full").selectExpr(
        *join_keys,
        """CASE
            WHEN row_count IS NULL THEN 'expired'
            WHEN commit_op IS NULL THEN 'unlogged'
            ELSE 'stored'
        END AS archive_status""",
        "commit_ts",
        "commit_op",
        "coalesce(row_count, 0) AS stored_rows",
        "coalesce(products, 0) AS product_count",
    )
