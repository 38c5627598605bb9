"""Select the table versions to compare from a commit log.

A history is the set of commits for one table and operation. Both baseline strategies evaluate
every commit as if it were the latest, so scheduled reports and streaming jobs can share them.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from partpulse.functions.times import SECONDS_PER_HOUR, seconds_between
from partpulse.operators.ordering import top_n

_log = logging.getLogger(__name__)

MERGE = "MERGE"
REPLACE_OPERATION = "CREATE OR REPLACE TABLE AS SELECT"
HISTORY_KEYS = ("source_table", "commit_op")
HISTORY_DEPTH = 20


class ShortHistoryError(ValueError):
    """Raised when a table has too few loads for a comparison."""


class VersionPair(NamedTuple):
    """The current and baseline version numbers of a comparison."""

    current: int
    baseline: int


def filter_commits(
    commits: DataFrame, *operations: str, table: str | None = None
) -> DataFrame:
    """Filter commits by ``operations`` and ``table``, each of which is optional."""
    if operations:
        commits = commits.filter(col("commit_op").isin(*operations))
    return commits if table is None else commits.filter(col("source_table") == table)


def get_latest_commits(commits: DataFrame, n: int = HISTORY_DEPTH) -> DataFrame:
    """Return the ``n`` latest commits of each history, with a 1-based ``recency`` rank."""
    return top_n(commits, n, _newest_first(), HISTORY_KEYS, "recency")


def with_gaps(commits: DataFrame) -> DataFrame:
    """Add the previous commit's version and the seconds elapsed since that commit."""
    with_previous_df = commits.withColumn(
        "_older", lead(_commit_struct()).over(_newest_first_window())
    )
    gap_cols = {
        "older_version": col("_older.version_no"),
        "gap_seconds": seconds_between("_older.commit_ts", "commit_ts"),
    }
    return with_previous_df.withColumns(gap_cols).drop("_older")


def select_lookback_baselines(
    commits: DataFrame,
    lookback_hours: Sequence[int],
    settle_seconds: int = 900,
    depth: int = HISTORY_DEPTH,
    allow_self: bool = True,
) -> DataFrame:
    """For each commit and lookback, select the earlier commit closest to that many hours before.

    The window covers ``depth`` commits, and ties go to the newer one. A load followed by another
    within ``settle_seconds`` is treated as incomplete, and the next commit is used instead. That
    may be the current commit itself, unless ``allow_self`` is false.
    """
    recent_commits = collect_list(_commit_struct()).over(
        _newest_first_window().rowsBetween(0, depth - 1)
    )
    ages_sql = (
        "transform(_in_view, c -> unix_seconds(commit_ts) - unix_seconds(c.commit_ts))"
    )
    distances_sql = (
        f"transform(_ages, age -> abs(age - lookback_hours * {SECONDS_PER_HOUR}L))"
    )
    candidates = (
        commits.withColumn("_in_view", recent_commits)
        .withColumn("lookback_hours", explode(lit(list(lookback_hours))))
        .selectExpr(
            "*",
            f"{ages_sql} AS _ages",
            f"slice({distances_sql}, 2, {depth}) AS _misses",
            "int(array_position(_misses, array_min(_misses))) AS _nearest",
        )
    )
    is_incomplete = (
        f"get(_ages, _nearest) - get(_ages, _nearest - 1) < {settle_seconds}"
    )
    if not allow_self:
        is_incomplete += " AND _nearest > 1"
    baseline = expr(f"get(_in_view, if({is_incomplete}, _nearest - 1, _nearest))")
    return _with_baseline(candidates, baseline).drop(
        "_in_view", "_ages", "_misses", "_nearest"
    )


def select_debounced_baselines(
    commits: DataFrame, min_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Select each commit's predecessor as its baseline.

    If the two are less than ``min_gap_seconds`` apart, go back one more commit.
    """
    previous_commits = collect_list(_commit_struct()).over(
        _newest_first_window().rowsBetween(1, 2)
    )
    is_within_min_gap = (
        seconds_between("get(_older, 0).commit_ts", "commit_ts") < min_gap_seconds
    )
    baseline = get("_older", when(is_within_min_gap, 1).otherwise(0))
    return _with_baseline(
        commits.withColumn("_older", previous_commits), baseline
    ).drop("_older")


def get_current_version_pairs(baselines: DataFrame, *tables: str) -> list[VersionPair]:
    """Return each table's latest version and its baseline.

    The versions are collected to the driver so that scans can use them to prune other versions.
    """
    latest_baselines = baselines.filter("recency = 1 AND enough_history")
    rows = latest_baselines.select(
        "source_table", "version_no", "baseline_version"
    ).collect()
    pairs = {table: VersionPair(current, baseline) for table, current, baseline in rows}
    if missing_tables := [table for table in tables if table not in pairs]:
        raise ShortHistoryError(
            f"too few loads of {' and '.join(missing_tables)} to choose a baseline"
        )
    for table, pair in pairs.items():
        _log.info("comparing %s version %d with version %d", table, *pair)
    return [pairs[table] for table in tables]


def versions_as_of(
    commits: DataFrame, timestamp: datetime, *tables: str
) -> list[int | None]:
    """Return each table's version as of ``timestamp``, or None if it did not exist yet."""
    commits_as_of = commits.filter(
        col("source_table").isin(*tables) & (col("commit_ts") <= timestamp)
    )
    latest_version = max_by("version_no", struct("commit_ts", "version_no"))
    versions = dict(commits_as_of.groupBy("source_table").agg(latest_version).collect())
    return [versions.get(table) for table in tables]


def with_commit_times(
    df: DataFrame, commits: DataFrame, **version_cols: str
) -> DataFrame:
    """Add a commit timestamp column for each ``output_col=version_col`` keyword argument."""
    for output_col, version_col in version_cols.items():
        commit_times = commits.selectExpr(
            f"version_no AS {version_col}", f"commit_ts AS {output_col}"
        )
        df = df.join(commit_times, version_col, "left")
    return df


def _newest_first() -> list[Column]:
    return [desc("commit_ts"), desc("version_no")]


def _newest_first_window() -> WindowSpec:
    return Window.partitionBy(*HISTORY_KEYS).orderBy(*_newest_first())


def _commit_struct() -> Column:
    return struct("version_no", "commit_ts")


def _with_baseline(commits: DataFrame, baseline: Column) -> DataFrame:
    baseline_cols = {
        "baseline_version": col("_baseline.version_no"),
        "baseline_age_seconds": seconds_between("_baseline.commit_ts", "commit_ts"),
        "enough_history": isnotnull("_baseline"),
    }
    return (
        commits.withColumn("_baseline", baseline)
        .withColumns(baseline_cols)
        .drop("_baseline")
    )
