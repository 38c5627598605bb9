"""Table load frequency and selection of the versions that the alerts compare."""

from pyspark.sql import DataFrame, SparkSession

from partpulse.operators import baselines
from partpulse.operators.baselines import (
    HISTORY_KEYS,
    MERGE,
    REPLACE_OPERATION,
    VersionPair,
    filter_commits,
    get_latest_commits,
)
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.tables import InputTables

# The commit operation that loads each versioned table. Other commits are corrections.
LOAD_OPERATIONS = {"product": MERGE, "shipping": REPLACE_OPERATION}

_BASELINE_COLUMNS = (
    "version_no AS current_version",
    "baseline_version",
    "baseline_age_seconds",
    "enough_history",
)


def recent_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest merge and replace commits, with the time since the previous load."""
    loads = get_latest_commits(
        filter_commits(
            InputTables(spark, data_dir)["table_commits"], MERGE, REPLACE_OPERATION
        )
    )
    return baselines.with_gaps(loads).select(
        *HISTORY_KEYS,
        "recency",
        "version_no",
        "commit_ts",
        "older_version",
        "gap_seconds",
    )


def lookback_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each table's latest merge and its baseline merge from about a day earlier."""
    merges = get_latest_commits(
        filter_commits(InputTables(spark, data_dir)["table_commits"], MERGE)
    )
    load_baselines = lookback_choices(merges, settings)
    return load_baselines.filter("recency = 1").selectExpr(
        "source_table", *_BASELINE_COLUMNS
    )


def debounced_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each table's latest load and the previous one, skipping a reload within the hour."""
    loads = get_latest_commits(
        filter_commits(
            InputTables(spark, data_dir)["table_commits"], MERGE, REPLACE_OPERATION
        )
    )
    load_baselines = baselines.select_debounced_baselines(
        loads, settings.debounce_seconds
    )
    return load_baselines.filter("recency = 1").selectExpr(
        *HISTORY_KEYS, *_BASELINE_COLUMNS
    )


def filter_load_commits(commits: DataFrame, *table_names: str) -> DataFrame:
    predicates = (
        f"(source_table = '{table}' AND commit_op = '{LOAD_OPERATIONS[table]}')"
        for table in table_names
    )
    return commits.filter(" OR ".join(predicates))


def lookback_choices(
    loads: DataFrame, settings: Settings, *lookback_hours: int
) -> DataFrame:
    """Select each load's baseline for the given lookbacks, defaulting to the configured lookback."""
    return baselines.select_lookback_baselines(
        loads,
        lookback_hours or [settings.lookback_hours],
        settings.settle_seconds,
        allow_self=settings.allow_self_baseline,
    )


def get_lookback_versions(tables: InputTables, settings: Settings) -> VersionPair:
    """Return the product versions that the price alert compares."""
    loads = _get_latest_loads(tables, "product")
    return baselines.get_current_version_pairs(
        lookback_choices(loads, settings), "product"
    )[0]


def get_debounced_versions(
    tables: InputTables, settings: Settings, *table_names: str
) -> list[VersionPair]:
    """Return the product and/or shipping versions that the catalogue alert compares."""
    load_baselines = baselines.select_debounced_baselines(
        _get_latest_loads(tables, *table_names), settings.debounce_seconds
    )
    return baselines.get_current_version_pairs(load_baselines, *table_names)


def _get_latest_loads(tables: InputTables, *table_names: str) -> DataFrame:
    """Return the latest load commits of the given tables.

    The commit log does not grow with table size, so coalesce to one partition to avoid a shuffle.
    """
    return get_latest_commits(
        filter_load_commits(tables["table_commits"], *table_names).coalesce(1)
    )
