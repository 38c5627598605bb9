"""Per-contact conversion probability, used as a benchmark for this month's conversion rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from partpulse.functions.ratios import zero_if_null
from partpulse.operators.joins import join_null_safe, aggregate_per_key
from partpulse.operators.kpis import deduplicate_activity
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.scratch import materialize_with_metric
from partpulse.sources.tables import InputTables

# Prior strength: the contact count at which a team's or agent's own rate has the same weight as
# the parent level's rate.
_PRIOR_CONTACTS = {"team_no": 300, "agent_no": 15}


def expected_conversion_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return this month's contacts with their outcome and a probability based on prior months."""
    month_start = settings.calendar.report_periods()["month"].start
    converted = expr("coalesce(order_count > 0, false) AS converted")
    activity = InputTables(spark, data_dir)["agent_activity"].select("*", converted)
    training_df, current_df = (
        deduplicate_activity(
            activity.filter(period_filter), *_PRIOR_CONTACTS, "converted"
        )
        for period_filter in (col("ts") < month_start, col("ts") >= month_start)
    )
    return with_conversion_probability(current_df, training_df).select(
        "activity_id", "agent_no", "converted", "chance"
    )


def with_conversion_probability(
    contacts: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Add ``chance``, the agent's historical conversion rate with hierarchical smoothing.

    The agent rate is shrunk toward the team rate, which is shrunk toward the overall rate. An
    agent with few contacts stays close to the team rate, and a new agent gets exactly that rate.
    """
    counts = training_df.groupBy(*_PRIOR_CONTACTS).agg(
        count("*").alias("contacts"), count_if("converted").alias("orders")
    )
    overall_rate_expr = (zero_if_null(F.sum("orders")) + 1) / (
        zero_if_null(F.sum("contacts")) + 2
    )
    counts, overall_rate = materialize_with_metric(counts, overall_rate_expr)
    contacts = contacts.withColumn("chance", lit(overall_rate))
    for level, prior_weight in _PRIOR_CONTACTS.items():
        sums = (F.sum(name).alias(name) for name in ("contacts", "orders"))
        joined_df = join_null_safe(
            contacts, aggregate_per_key(counts, [level], *sums), [level], "left"
        )
        contacts = joined_df.withColumn("chance", _smoothed_rate(prior_weight)).drop(
            "contacts", "orders"
        )
    return contacts


def _smoothed_rate(prior_weight: int) -> Column:
    return (zero_if_null("orders") + prior_weight * col("chance")) / (
        zero_if_null("contacts") + prior_weight
    )
