"""Backfill hourly contact-centre runs missed during an outage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    expr,
    greatest,
    inline,
    lit,
    trunc,
    unix_micros,
)

from partpulse.functions.calendar import HOUR, BusinessCalendar, Span
from partpulse.functions.times import SECONDS_PER_HOUR, local_date
from partpulse.operators import kpis
from partpulse.operators.kpis import ALL_METRICS, ADDITIVE_METRICS
from partpulse.operators.periods import explode_by_period
from partpulse.plans.contact_center import regional_reports
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.store import Dataset, Store
from partpulse.sources.tables import InputTables

RUN_TOTALS = Dataset(
    "run_totals",
    {
        "run_id": "string",
        "run_ts": "timestamp",
        "audience": "string",
        "period_name": "string",
        **ALL_METRICS,
    },
    partition_by="run_id",
)


def contact_center_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
    runs_per_step: int = 24,
) -> DataFrame:
    """Backfill and return the point-in-time regional totals for each hourly run.

    Covers every full hour from ``first_run`` to ``last_run``, by default the last 24. Existing runs
    are kept. Missing runs are computed in batches, with one scan and one commit per batch.
    """
    last_hour = (
        BusinessCalendar(last_run or settings.run_time, settings.zone)
        .on_the_hour()
        .run_time
    )
    first_hour = (
        BusinessCalendar(first_run or last_hour - 23 * HOUR, settings.zone)
        .on_the_hour()
        .run_time
    )
    hour_offsets = range((last_hour - first_hour) // HOUR + 1)
    runs = [
        BusinessCalendar(first_hour + offset * HOUR, settings.zone)
        for offset in hour_offsets
    ]

    activity_df = InputTables(spark, data_dir)["agent_activity"]
    store = Store(spark, output_dir, "contact_center_catch_up")
    missing_runs = [run for run in runs if not store.paths(RUN_TOTALS, [run.run_id])]
    for start in range(0, len(missing_runs), runs_per_step):
        totals_df = compute_point_in_time_totals(
            activity_df, missing_runs[start : start + runs_per_step], settings
        )
        with store.revise() as revision:
            revision.replace(RUN_TOTALS, totals_df, partitions=[])
    return store.read(RUN_TOTALS, [run.run_id for run in runs]).drop("run_id")


def compute_point_in_time_totals(
    activity_df: DataFrame, runs: Sequence[BusinessCalendar], settings: Settings
) -> DataFrame:
    """Compute totals for ``runs`` (sorted oldest first) from the records visible to each run.

    Records are pre-aggregated by day and by the first run they are visible to. Only these small
    aggregates are replicated per run, so many runs cost about as much as one.
    """
    first_run, last_run = runs[0], runs[-1]
    filtered_df = activity_df.filter(
        Span(first_run.report_periods()["year"].start, last_run.run_time).contains("ts")
        & (col("received_ts") <= last_run.run_time)
        & col("sales_region").isin(*settings.regions)
    )
    deduped_df = kpis.deduplicate_activity(
        filtered_df, "ts", "received_ts", "sales_region", *ADDITIVE_METRICS
    )
    # A record is visible to a run if event time < run time and arrival time <= run time.
    visible_at_micros = greatest(unix_micros("ts") + 1, unix_micros("received_ts"))
    hours_until_visible = (visible_at_micros - unix_micros(lit(first_run.run_time))) / (
        SECONDS_PER_HOUR * 1_000_000
    )
    dated_df = deduped_df.withColumns(
        {
            "day": local_date("ts", settings.zone),
            "seen_from": greatest(ceil(hours_until_visible), lit(0)),
        }
    )
    exploded_runs = inline(array(*(_build_run_struct(run, first_run) for run in runs)))
    partial_sums_df = kpis.sum_metrics_by(
        dated_df, "sales_region", "day", "seen_from"
    ).select("*", exploded_runs)

    today = col("today")
    periods = {
        "day": Span(today, date_add(today, 1)),
        "month": Span(trunc(today, "month"), today),
        "year": Span(trunc(today, "year"), today),
    }
    period_sums_df = explode_by_period(
        partial_sums_df.filter("seen_from <= hour_no"), "day", periods
    )
    report_lines_df = regional_reports(activity_df.sparkSession, settings).select(
        "*", exploded_runs
    )
    totals_df = kpis.with_ratios(kpis.totals(period_sums_df, report_lines_df))
    return totals_df.withColumnRenamed("sales_region", "audience")


def _build_run_struct(run: BusinessCalendar, first_run: BusinessCalendar) -> Column:
    return expr(
        f"struct('{run.run_id}' AS run_id, DATE '{run.today}' AS today,"
        f" timestamp_seconds({run.run_time.timestamp():.0f}) AS run_ts,"
        f" {(run.run_time - first_run.run_time) // HOUR} AS hour_no)"
    )
