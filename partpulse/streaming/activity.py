"""Streaming contact-centre KPIs computed from the agent activity feed.

The tables are partitioned by week. Records can arrive several days late, so a batch would touch
most days of a week anyway, and daily partitions would only add small files.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from partpulse.functions.calendar import HOUR
from partpulse.functions.times import hour_floor
from partpulse.jobs.activity_ledger import count_once
from partpulse.operators import kpis
from partpulse.operators.kpis import (
    AGENT,
    ALL_METRICS,
    REPORT_KEY,
    ADDITIVE_METRICS,
    TEAM_COLUMNS,
)
from partpulse.operators.periods import explode_by_period
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.schemas import get_column_types
from partpulse.sources.store import Dataset, Revision, Store, resolve_output_dir
from partpulse.streaming.runner import CATCH_UP, Pace, run_into

AGENT_HOURS = Dataset(
    "agent_hours",
    {
        "week": "date",
        "business_day": "date",
        "hour_start": "timestamp",
        **get_column_types("agent_activity", *AGENT),
        "activity_count": "bigint",
        **ADDITIVE_METRICS,
    },
    partition_by="week",
)
LEADERBOARDS = Dataset(
    "leaderboards",
    {
        "week": "date",
        "business_day": "date",
        "sales_region": "string",
        "row_no": "bigint",
        **get_column_types("agent_activity", *TEAM_COLUMNS),
        **ALL_METRICS,
    },
    partition_by="week",
)

_HOURLY_KPIS_NAME = "hourly_agent_kpis"
_AGENT_HOUR_KEY = ("week", "business_day", "hour_start", *AGENT)


def hourly_agent_kpis_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain hourly aggregates per agent, updating past hours when late records arrive."""
    return _run_hourly_kpi_stream(
        Store(spark, output_dir, _HOURLY_KPIS_NAME), data_dir, settings, pace
    )


def team_leaderboards_from_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the day, month and year leaderboards by rolling up the stored hourly aggregates."""
    if settings.calendar.local_time.utcoffset() % HOUR:
        raise ValueError(f"UTC hours do not add up to the periods of {settings.zone}")
    output_dir = resolve_output_dir(spark, output_dir)
    hourly_agent_kpis_stream(spark, data_dir, output_dir, settings)
    hourly_kpis = Store(spark, output_dir, _HOURLY_KPIS_NAME).read(AGENT_HOURS)
    period_kpis = explode_by_period(
        hourly_kpis, "hour_start", settings.calendar.report_periods()
    )
    ranked_teams = kpis.rank_teams(
        kpis.sum_metrics_by(period_kpis, "period_name", *TEAM_COLUMNS)
    )
    return ranked_teams.select(
        *dict.fromkeys([*REPORT_KEY, "row_no", *TEAM_COLUMNS, *ALL_METRICS])
    )


def on_time_agent_kpis_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
    lateness: timedelta = 2 * HOUR,
) -> DataFrame:
    """Maintain hourly aggregates of the records received within ``lateness`` of their event time.

    Use this when published metrics must stop changing: an hour is final once arrival time is
    ``lateness`` past its end. Each record is filtered on its own event and arrival timestamps, so
    the result does not depend on batch boundaries or other records. Use
    ``hourly_agent_kpis_stream`` to include late records.
    """

    def drop_late_records(records: DataFrame) -> DataFrame:
        return records.filter(col("received_ts") <= col("ts") + lateness)

    store = Store(spark, output_dir, "on_time_agent_kpis")
    return _run_hourly_kpi_stream(store, data_dir, settings, pace, drop_late_records)


def daily_leaderboard_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a team leaderboard per business day and region, reranking days with new records."""

    def process_batch(revision: Revision, batch: DataFrame) -> None:
        count_once(
            revision,
            batch,
            settings.zone,
            TEAM_COLUMNS,
            partial(_update_leaderboards, revision),
        )

    store = Store(spark, output_dir, "daily_leaderboards")
    run_into(store, data_dir, "agent_activity", process_batch, pace)
    return store.read(LEADERBOARDS).drop("week")


def _run_hourly_kpi_stream(
    store: Store,
    data_dir: str,
    settings: Settings,
    pace: Pace,
    input_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run the hourly aggregation stream and return the KPIs with null metrics filled.

    All-null sums are stored as null because the period reports show them as missing.
    """

    def process_batch(revision: Revision, batch: DataFrame) -> None:
        count_once(
            revision,
            batch,
            settings.zone,
            AGENT,
            partial(_update_agent_hours, revision),
        )

    run_into(store, data_dir, "agent_activity", process_batch, pace, input_filter)
    return kpis.fill_null_metrics(store.read(AGENT_HOURS)).drop("week", "business_day")


def _update_agent_hours(
    revision: Revision, records: DataFrame, weeks: set[date]
) -> None:
    updates = records.withColumns(
        {"hour_start": hour_floor("ts"), "activity_count": lit(1)}
    )
    combined = revision.store.read(AGENT_HOURS, weeks).unionByName(
        updates, allowMissingColumns=True
    )
    activity_count = F.sum("activity_count").alias("activity_count")
    hourly_kpis = combined.groupBy(*_AGENT_HOUR_KEY).agg(
        activity_count, *kpis.metric_sum_exprs()
    )
    revision.replace(AGENT_HOURS, hourly_kpis, weeks)


def _update_leaderboards(
    revision: Revision, records: DataFrame, weeks: set[date]
) -> None:
    combined = revision.store.read(LEADERBOARDS, weeks).unionByName(
        records, allowMissingColumns=True
    )
    team_totals = kpis.sum_metrics_by(combined, "week", "business_day", *TEAM_COLUMNS)
    revision.replace(
        LEADERBOARDS,
        kpis.rank_teams(team_totals, ["business_day", "sales_region"]),
        weeks,
    )
