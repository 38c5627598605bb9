"""Reports on product change history across the stored versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from partpulse.functions.times import seconds_between
from partpulse.operators import history
from partpulse.operators.baselines import filter_commits, with_commit_times
from partpulse.operators.components import connected_groups, shared_key_edges
from partpulse.operators.pairing import COST_AND_PRICE
from partpulse.operators.storefront import PART_KEY
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.schemas import PRODUCT_ATTRIBUTES
from partpulse.sources.scratch import materialize
from partpulse.sources.tables import InputTables

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes made by each product commit."""
    tables = InputTables(spark, data_dir)
    versions = tables.product_version_numbers
    return history.build_change_feed(
        tables["product_versions"], versions, PRODUCT_ATTRIBUTES
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-stock period of a for-sale product, with its duration and end reason."""
    tables = InputTables(spark, data_dir)
    stockouts = history.find_stockout_spells(
        tables["product_versions"], tables.product_version_numbers
    )
    commits = filter_commits(tables["table_commits"], table="product")
    timestamped = with_commit_times(
        stockouts, commits, began="from_version", ended="to_version"
    )
    return timestamped.select(
        *stockouts.columns, seconds_between("began", "ended").alias("out_seconds")
    )


def price_reversals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return large cost and price changes that were reverted in the next version.

    These indicate feed errors that cause false alerts.
    """
    tables = InputTables(spark, data_dir)
    versions = tables.product_version_numbers
    return history.find_reversals(
        tables["product_versions"], versions, settings.rise_pct
    )


def part_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that refer to the same part, using connected components.

    Ids are linked through duplicates, newly assigned ids and revised part numbers.
    """
    part_keys = InputTables(spark, data_dir)["product_versions"].select("id", *PART_KEY)
    identities = materialize(part_keys.distinct())
    edges = shared_key_edges(identities.filter("mpn != ''"), PART_KEY)
    return connected_groups(identities.select("id").distinct(), edges)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of cost and price changes per category, for tuning alert thresholds."""
    tables = InputTables(spark, data_dir)
    version_changes = history.get_cost_and_price_changes(
        tables["product_versions"], tables.product_version_numbers, "ptype_group_id"
    )
    metrics = [col(f"{measure}_pct").alias(measure) for measure in COST_AND_PRICE]
    changes = version_changes.unpivot(
        "ptype_group_id", metrics, "metric", "pct"
    ).filter("pct != 0")
    quantiles = percentile_approx("pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return changes.groupBy("ptype_group_id", "metric").agg(
        count("*").alias("change_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )
