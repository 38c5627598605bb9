"""Streaming alerts driven by the commit log, evaluated for each product merge as it arrives.

The stream stores the commits it has seen. A merge is pending when the versions it should compare
are new, or have changed because an older commit arrived late. All pending merges in a batch are
evaluated together. Consecutive merges are grouped into blocks, with one lane (counter field) per
merge, so a product or rate shared by several merges in a block is shuffled and joined only once.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    isnull,
    last,
    lit,
    struct,
)

from partpulse.functions.positions import number_at, index_of
from partpulse.operators import alerts, baselines
from partpulse.operators.entities import BRAND_AND_VENDOR, VENDOR, select_entity_kind
from partpulse.operators.joins import (
    repartition_by_row_count,
    measure_key_skew,
    prefilter_by_key_hash,
)
from partpulse.operators.lanes import filter_nonzero_in_any_lane
from partpulse.operators.pairing import (
    ALL_MEASURES,
    PRODUCT_MEASURES,
    ShippingRates,
    ScopeFilter,
    select_comparison_columns,
    distinct_pairs,
    with_change_flags,
)
from partpulse.operators.snapshots import for_sale, get_zone_rates
from partpulse.operators.storefront import PART_KEY
from partpulse.plans.alert import make_storefront_filter
from partpulse.plans.commits import (
    LOAD_OPERATIONS,
    filter_load_commits,
    lookback_choices,
)
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.schemas import SCHEMAS
from partpulse.sources.scratch import materialize, materialize_with_metric
from partpulse.sources.store import Dataset, Revision, Store
from partpulse.sources.tables import InputTables
from partpulse.streaming.runner import CATCH_UP, Pace, run_into

# Limits the width of a deduplicated row and the per-product fan-out of the pairing join.
MERGES_PER_BLOCK = 16

_PRODUCT_VERSION_COLUMNS = {"version_no": "bigint", "baseline_version": "bigint"}
_SHIPPING_VERSION_COLUMNS = {
    "shipping_version": "bigint",
    "shipping_baseline": "bigint",
}
_ENTITY_COLUMNS = {"entity_kind": "string", "entity_id": "bigint"}
_MERGE_VERSION_KEY = ["version_no"]

SEEN_COMMITS = Dataset("commits", SCHEMAS["table_commits"])
PRICE_ALERTS = Dataset(
    "alerts",
    {
        **_PRODUCT_VERSION_COLUMNS,
        **_ENTITY_COLUMNS,
        "total_mpn": "bigint",
        "cost_up_count": "bigint",
        "cost_up_share": "double",
        "price_up_count": "bigint",
        "price_up_share": "double",
    },
    partition_by="version_no",
)
CATALOG_ALERTS = Dataset(
    "alerts",
    {
        **_PRODUCT_VERSION_COLUMNS,
        **_SHIPPING_VERSION_COLUMNS,
        **_ENTITY_COLUMNS,
        "matched_mpn": "bigint",
        **dict.fromkeys(alerts.CHANGE_SHARES, "double"),
    },
    partition_by="version_no",
)


@dataclass(frozen=True)
class PendingComparisons:
    """Pending merges keyed by ``version_no``, with the other versions each one compares."""

    frame: DataFrame
    rows: Sequence[Row]

    @property
    def merges(self) -> list[int]:
        return sorted(row.version_no for row in self.rows)

    def snapshots(self, df: DataFrame, version_col: str) -> DataFrame:
        """Return each merge's snapshot at ``version_col``, keyed by the merge's ``version_no``."""
        filtered = df.filter(
            col("version_no").isin([row[version_col] for row in self.rows])
        )
        version_mapping = self.frame.selectExpr(
            "version_no", f"{version_col} AS stored_version"
        )
        stored = filtered.withColumnRenamed("version_no", "stored_version")
        return stored.join(version_mapping, "stored_version").drop("stored_version")

    def folded(
        self,
        df: DataFrame,
        version_cols: Collection[str],
        scope: ScopeFilter | None = None,
    ) -> list[DataFrame]:
        """Return the ``snapshots`` for each version column, deduplicated per ``block`` of merges.

        The ``copies`` struct holds the row's occurrence count in one lane per merge. All version
        columns share a single shuffle of the stored rows. ``scope`` optionally filters the
        deduplicated rows by part key and reuses that shuffle, except for hot keys, whose rows are
        repartitioned by all columns.
        """
        num_lanes = min(len(self.rows), MERGES_PER_BLOCK)
        columns = df.drop("version_no").columns
        versions = sorted(
            {row[version_col] for row in self.rows for version_col in version_cols}
        )
        filtered = df.filter(col("version_no").isin(versions))

        def lane_counts_expr(side: int, version_col: str) -> Column:
            bit_offset = side * MERGES_PER_BLOCK
            sums = (
                f"sum(bit_get(uses, {bit_offset + lane})) AS lane_{lane}"
                for lane in range(num_lanes)
            )
            return expr(f"struct({', '.join(sums)}) AS in_{version_col}")

        def deduplicate(
            stored: DataFrame, keys: Sequence[str], row_count: int | None = None
        ) -> DataFrame:
            repartitioned = repartition_by_row_count(stored, *keys, size=row_count)
            with_bitmask = repartitioned.join(
                broadcast(self._uses(version_cols)), "version_no"
            )
            counts = (
                lane_counts_expr(side, version_col)
                for side, version_col in enumerate(version_cols)
            )
            return with_bitmask.groupBy(*columns, "block").agg(*counts)

        if scope:
            total_count, is_hot, hot_count = measure_key_skew(filtered, PART_KEY)
            deduplicated = scope(
                deduplicate(filtered.filter(~is_hot), PART_KEY, total_count - hot_count)
            )
            if hot_count:
                hot_rows = scope(
                    deduplicate(filtered.filter(is_hot), columns, hot_count)
                )
                deduplicated = deduplicated.unionByName(hot_rows)
        else:
            deduplicated = deduplicate(filtered, columns)
        materialized = materialize(deduplicated)
        sides = (
            materialized.selectExpr(*columns, "block", f"in_{version_col} AS copies")
            for version_col in version_cols
        )
        return [filter_nonzero_in_any_lane(side) for side in sides]

    def by_merge(self, pairs: DataFrame) -> DataFrame:
        """Replace ``block`` and ``lane`` with the corresponding merge's ``version_no``."""
        merge_version = number_at(
            self.merges, expr(f"block * {MERGES_PER_BLOCK} + lane")
        )
        return pairs.withColumn("version_no", merge_version).drop("block", "lane")

    def _uses(self, version_cols: Collection[str]) -> DataFrame:
        """Build the ``uses`` bitmask for each stored version and block.

        A bit is set for each (version column, lane) pair that references the version.
        """
        indexed = self.frame.withColumn("place", index_of(self.merges, "version_no"))
        exploded = indexed.selectExpr(
            f"int(place DIV {MERGES_PER_BLOCK}) AS block",
            f"place % {MERGES_PER_BLOCK} AS lane",
            f"posexplode(array({', '.join(version_cols)})) AS (side, version_no)",
        )
        bitmask = expr(
            f"bit_or(shiftleft(1L, side * {MERGES_PER_BLOCK} + lane)) AS uses"
        )
        return exploded.groupBy("version_no", "block").agg(bitmask)


def price_alert_on_commit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Evaluate the price alert once per product merge.

    A vendor's share is based on its catalogue size as of that merge, so later commits never change
    an earlier alert.
    """

    def select_baselines(commits: DataFrame) -> DataFrame:
        merges = lookback_choices(filter_load_commits(commits, "product"), settings)
        return merges.select(*_PRODUCT_VERSION_COLUMNS).dropna()

    def evaluate_alerts(tables: InputTables, pending: PendingComparisons) -> DataFrame:
        current = pending.snapshots(tables["product_versions"], "version_no")
        pairs = _build_storefront_pairs(tables, settings, pending, PRODUCT_MEASURES)
        totals = alerts.increase_totals(
            pairs, BRAND_AND_VENDOR, settings.rise_pct, _MERGE_VERSION_KEY
        )
        # Safe to prefilter: a catalogue includes all matched parts, so using its size as the
        # denominator can only lower a vendor's share.
        widespread = alerts.filter_widespread_increases(totals, settings.share_pct)
        metric_cols = ("on_storefront", *alerts.INCREASE_METRICS)
        candidates = materialize(
            widespread.select(*_MERGE_VERSION_KEY, *_ENTITY_COLUMNS, *metric_cols)
        )
        vendors = select_entity_kind(candidates, VENDOR)
        catalogs = prefilter_by_key_hash(
            current, vendors, [*_MERGE_VERSION_KEY, VENDOR.id_column]
        )
        with_catalog_size = alerts.with_vendor_catalog_size(
            candidates, catalogs, _MERGE_VERSION_KEY
        )
        return alerts.filter_widespread_increases(with_catalog_size, settings.share_pct)

    store = Store(spark, output_dir, "price_alert_on_commit")
    return _run_commit_stream(
        store, data_dir, PRICE_ALERTS, select_baselines, evaluate_alerts, pace
    )


def catalog_alert_on_commit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Evaluate the catalogue alert once per product merge, with shipping rates as of its commit."""

    def evaluate_alerts(tables: InputTables, pending: PendingComparisons) -> DataFrame:
        shipping = get_zone_rates(tables["shipping_versions"], settings.shipping_zone)
        rates = ShippingRates(*pending.folded(shipping, _SHIPPING_VERSION_COLUMNS))
        pairs = _build_storefront_pairs(tables, settings, pending, ALL_MEASURES, rates)
        totals = alerts.change_totals(
            with_change_flags(pairs, ALL_MEASURES), BRAND_AND_VENDOR, _MERGE_VERSION_KEY
        )
        return alerts.filter_widespread_changes(totals, settings.share_pct)

    store = Store(spark, output_dir, "catalog_alert_on_commit")
    select_baselines = partial(_select_catalog_baselines, settings.debounce_seconds)
    return _run_commit_stream(
        store, data_dir, CATALOG_ALERTS, select_baselines, evaluate_alerts, pace
    )


def _build_storefront_pairs(
    tables: InputTables,
    settings: Settings,
    pending: PendingComparisons,
    measures: Sequence[str],
    rates: ShippingRates | None = None,
) -> DataFrame:
    """Return each pending merge's distinct pairs of products for sale on the storefront.

    Both rows of a pair share a part key, so the storefront filter can be pushed down to both sides
    of the join.
    """
    products = select_comparison_columns(for_sale(tables["product_versions"]))
    sides = pending.folded(
        products, _PRODUCT_VERSION_COLUMNS, make_storefront_filter(tables, settings)
    )
    pairs = distinct_pairs(
        *sides, measures, rates=rates, by=["block"], per_product=False
    )
    return pending.by_merge(pairs).withColumn("on_storefront", lit(True))


def _select_catalog_baselines(debounce_seconds: int, commits: DataFrame) -> DataFrame:
    """Return each merge's baseline version and the shipping versions as of its commit time."""
    merges, rate_loads = (
        baselines.select_debounced_baselines(
            filter_load_commits(commits, table), debounce_seconds
        )
        for table in ("product", "shipping")
    )
    rates = expr(
        "struct(version_no AS shipping_version, baseline_version AS shipping_baseline)"
    )
    combined = rate_loads.withColumn("rates", rates).unionByName(
        merges, allowMissingColumns=True
    )
    # An unpartitioned window is safe: it covers two commit logs, which do not grow with table size.
    as_of_window = Window.orderBy("commit_ts", isnull("rates"), "version_no")
    forward_filled = combined.withColumn(
        "rates", last("rates", ignorenulls=True).over(as_of_window)
    )
    return (
        forward_filled.filter("source_table = 'product'")
        .select(*_PRODUCT_VERSION_COLUMNS, "rates.*")
        .dropna()
    )


def _run_commit_stream(
    store: Store,
    data_dir: str,
    dataset: Dataset,
    select_baselines: Callable[[DataFrame], DataFrame],
    evaluate_alerts: Callable[[InputTables, PendingComparisons], DataFrame],
    pace: Pace,
) -> DataFrame:
    def process_batch(revision: Revision, batch: DataFrame) -> None:
        previous_commits = store.read(SEEN_COMMITS)
        all_commits = materialize(previous_commits.unionByName(batch).distinct())
        revision.replace(SEEN_COMMITS, all_commits)
        # Reopen the tables so their file listings include the versions these commits refer to.
        tables = InputTables(store.spark, data_dir)
        is_stored = col("version_no").isin(tables.product_version_numbers)
        changed = (
            select_baselines(all_commits)
            .subtract(select_baselines(previous_commits))
            .filter(is_stored)
        )
        pending = PendingComparisons(
            *materialize_with_metric(changed, collect_list(struct(*changed.columns)))
        )
        if pending.rows:
            new_alerts = evaluate_alerts(tables, pending).join(
                pending.frame, "version_no"
            )
            revision.replace(dataset, new_alerts, pending.merges)

    is_tracked_table = col("source_table").isin(*LOAD_OPERATIONS)
    run_into(
        store,
        data_dir,
        "table_commits",
        process_batch,
        pace,
        lambda df: df.filter(is_tracked_table),
    )
    return store.read(dataset)
