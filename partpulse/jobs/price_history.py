"""SCD Type 2 history of each product's vendor, cost and price.

The table is partitioned by the version that closed each validity period. Merging a new version
therefore reads and rewrites only the open periods and leaves closed ones untouched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from partpulse.operators.baselines import filter_commits, with_commit_times
from partpulse.operators.history import (
    explode_runs_to_versions,
    merge_adjacent_runs,
    build_version_runs,
)
from partpulse.sources.schemas import get_column_types
from partpulse.sources.store import Dataset, Store
from partpulse.sources.tables import InputTables

_TRACKED_COLUMNS = ("today_vendor_id", "today_cost", "today_price")

HISTORY = Dataset(
    "periods",
    {
        "id": "bigint",
        "from_version": "bigint",
        "to_version": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        **get_column_types("product_versions", *_TRACKED_COLUMNS),
    },
    partition_by="to_version",
)


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the price history to the latest stored version and return it.

    The backlog is merged in one pass and committed before the latest version is merged.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output_dir, "product_price_history")
    commits_df = filter_commits(tables["table_commits"], table="product")
    versions = tables.product_version_numbers
    for batch in (versions[:-1], versions[-1:]):
        merge_versions(store, tables["product_versions"], commits_df, batch)
    return store.read(HISTORY)


def merge_versions(
    store: Store, products_df: DataFrame, commits_df: DataFrame, versions: Sequence[int]
) -> None:
    """Merge any ``versions`` not yet in the history, closing and opening validity periods.

    Periods that extend to the first new version are truncated there and merged with the periods
    that follow. Usually only open periods are affected, but late-arriving versions are supported.
    """
    merged_versions = store.notes.get("versions", [])
    new_versions = sorted(set(versions) - set(merged_versions))
    if not new_versions:
        return
    later_versions = [
        version for version in merged_versions if version > new_versions[0]
    ]
    affected_partitions = [None, *later_versions]
    affected_df = store.read(HISTORY, affected_partitions)

    snapshots_df = products_df.filter(col("version_no").isin(new_versions)).select(
        "id", "version_no", *_TRACKED_COLUMNS
    )
    if later_versions:
        snapshots_df = snapshots_df.union(
            explode_runs_to_versions(affected_df, later_versions).select(
                *snapshots_df.columns
            )
        )
    periods_df = build_version_runs(
        snapshots_df, sorted([*new_versions, *later_versions]), _TRACKED_COLUMNS
    )
    if merged_versions:
        overlapping_df = affected_df.filter(col("from_version") < new_versions[0])
        truncated_df = overlapping_df.withColumn(
            "to_version", lit(new_versions[0])
        ).select(*periods_df.columns)
        periods_df = merge_adjacent_runs(
            periods_df.union(truncated_df), _TRACKED_COLUMNS
        )

    commit_times_df = _resolve_commit_times(
        commits_df, affected_df, [*merged_versions, *new_versions]
    )
    history_df = with_commit_times(
        periods_df, commit_times_df, valid_from="from_version", valid_to="to_version"
    )
    with store.revise(versions=sorted([*merged_versions, *new_versions])) as revision:
        revision.replace(HISTORY, history_df, affected_partitions)


def _resolve_commit_times(
    commits_df: DataFrame, periods_df: DataFrame, versions: list[int]
) -> DataFrame:
    """Return at most one commit time per version, using the stored time if the log has none."""
    stored_times_df = periods_df.selectExpr("from_version", "valid_from")
    all_times_df = commits_df.select("version_no", "commit_ts").union(stored_times_df)
    filtered_df = all_times_df.filter(col("version_no").isin(versions))
    return broadcast(
        filtered_df.groupBy("version_no").agg(F.max("commit_ts").alias("commit_ts"))
    )
