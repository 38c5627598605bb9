"""Contact-centre KPIs: agent and team aggregates, ratios, totals and report ordering.

Conversion and average order value are always ratios of sums, never means of ratios.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    grouping,
    isnotnull,
    lit,
    when,
)

from partpulse.functions.calendar import Span
from partpulse.functions.ratios import (
    MONEY_TOTAL,
    average_order_value,
    conversion,
    zero_if_null,
)
from partpulse.operators.ordering import with_row_number
from partpulse.operators.periods import explode_by_period

TEAM_COLUMNS = ("sales_region", "team_no", "team_name", "supervisor_name")
AGENT = (*TEAM_COLUMNS, "agent_no", "agent_name")
REPORT_KEY = ("period_name", "sales_region")
ADDITIVE_METRICS = {
    "order_count": "bigint",
    "gross_revenue": MONEY_TOTAL,
    "interactions": "bigint",
}
ALL_METRICS = {**ADDITIVE_METRICS, "conversion": "double", "aov": MONEY_TOTAL}


def deduplicate_activity(activity_df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``activity_id`` and ``columns``, dropping duplicates before the shuffle."""
    return activity_df.select("activity_id", *columns).distinct()


def metric_sum_exprs() -> list[Column]:
    """Return sum expressions for the additive metrics, for raw or pre-aggregated rows."""
    return [
        expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in ADDITIVE_METRICS.items()
    ]


def sum_metrics_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*metric_sum_exprs())


def sum_metrics_by_period(
    activity_df: DataFrame, periods: Mapping[str, Span], *keys: str
) -> DataFrame:
    """Sum the metrics by ``period_name`` and ``keys``, counting each record once per period."""
    deduplicated_df = deduplicate_activity(activity_df, "ts", *keys, *ADDITIVE_METRICS)
    return sum_metrics_by(
        explode_by_period(deduplicated_df, "ts", periods), "period_name", *keys
    )


def fill_null_metrics(df: DataFrame) -> DataFrame:
    return df.withColumns({name: zero_if_null(name) for name in ADDITIVE_METRICS})


def with_ratios(df: DataFrame) -> DataFrame:
    """Add ``conversion`` and ``aov``. Null revenue becomes 0, while null counts stay null."""
    return df.withColumns(
        {
            "gross_revenue": zero_if_null("gross_revenue"),
            "conversion": conversion("order_count", "interactions"),
            "aov": average_order_value("gross_revenue", "order_count"),
        }
    )


def totals(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Sum the metrics by the columns of ``groups_df``. Groups without data get zero totals."""
    padded_df = df.unionByName(groups_df, allowMissingColumns=True)
    return fill_null_metrics(sum_metrics_by(padded_df, *groups_df.columns))


def with_totals(df: DataFrame, level: str, groups_df: DataFrame) -> DataFrame:
    """Set ``row_level`` to ``level`` and append one ``total`` row per group."""
    totals_df = totals(df, groups_df).withColumn("row_level", lit("total"))
    detail_df = df.withColumn("row_level", lit(level))
    return detail_df.unionByName(totals_df, allowMissingColumns=True)


def aggregate_by_agent(agents_df: DataFrame) -> DataFrame:
    """Sum the metrics by period and agent. Yearly rows are not split by supervisor."""
    supervisor = when(col("period_name") != "year", col("supervisor_name"))
    return sum_metrics_by(
        agents_df.withColumn("supervisor_name", supervisor), "period_name", *AGENT
    )


def rank_agents(agents_df: DataFrame) -> DataFrame:
    """Rank the agents in each report by team name, then by descending revenue."""
    return with_row_number(with_ratios(agents_df), _agent_sort_order(), REPORT_KEY)


def rank_teams(
    teams_df: DataFrame, partition_by: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Rank the teams in each leaderboard by descending revenue."""
    return with_row_number(with_ratios(teams_df), _team_sort_order(), partition_by)


def rank_teams_with_total(teams_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Rank teams and append a total row per report, even for ``reports_df`` entries with none."""
    leaderboard_df = with_ratios(with_totals(teams_df, "team", reports_df))
    labelled_df = _label_totals(
        leaderboard_df, "total", "team", ("team_name", "supervisor_name")
    )
    return with_row_number(
        labelled_df, [col("row_level") == "total", *_team_sort_order()], REPORT_KEY
    )


def rank_agents_with_team_totals(agents_df: DataFrame) -> DataFrame:
    """Rank agents by team number, with a subtotal row after each team with a non-null number."""
    agent_keys = ["period_name", *AGENT]
    team_keys = [*REPORT_KEY, "team_no"]
    level = when(grouping("agent_no") == 1, "team_total").otherwise("agent")
    aggregated_df = agents_df.groupingSets([agent_keys, team_keys], *agent_keys).agg(
        level.alias("row_level"), *metric_sum_exprs()
    )
    is_total = col("row_level") == "team_total"
    filled_df = aggregated_df.filter(~is_total | isnotnull("team_no")).withColumns(
        {name: coalesce(name, when(is_total, 0)) for name in ADDITIVE_METRICS}
    )
    labelled_df = _label_totals(
        filled_df, "team_total", "agent", ("agent_name", "team_name")
    )
    return with_row_number(
        with_ratios(labelled_df),
        ["team_no", is_total, *_agent_sort_order()],
        REPORT_KEY,
    )


def filter_by_team(df: DataFrame, team_no: int) -> DataFrame:
    """Filter to one team. A table without ``team_no`` applies to all teams and is left as is."""
    return df.filter(col("team_no") == team_no) if "team_no" in df.columns else df


def _label_totals(
    df: DataFrame, total_level: str, prefix: str, blank_cols: Sequence[str]
) -> DataFrame:
    is_total = col("row_level") == total_level
    label = when(is_total, "Total").otherwise(col(f"{prefix}_no").cast("string"))
    blank_exprs = {name: when(is_total, "").otherwise(col(name)) for name in blank_cols}
    return df.withColumns({f"{prefix}_label": label, **blank_exprs})


def _agent_sort_order() -> list[Column | str]:
    tiebreakers = ["agent_no", "agent_name", "team_no", "supervisor_name"]
    return ["team_name", desc("gross_revenue"), *tiebreakers]


def _team_sort_order() -> list[Column | str]:
    return [desc("gross_revenue"), "team_no", "team_name", "supervisor_name"]
