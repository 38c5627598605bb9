"""Tests for batched version comparisons: shuffle behavior and per-comparison results."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from partpulse.operators import joins
from partpulse.operators.pairing import (
    ALL_MEASURES,
    COST_AND_PRICE,
    PRODUCT_MEASURES,
    ShippingRates,
    select_comparison_columns,
    distinct_pairs,
)
from partpulse.operators.snapshots import get_zone_rates
from partpulse.plans.alert import make_storefront_filter
from partpulse.settings import DEFAULTS
from partpulse.sources.tables import InputTables
from partpulse.streaming.alerts import PendingComparisons
from tests.support import to_multiset, collect, frame

PRODUCT_ROLES = ["version_no", "baseline"]
RATE_ROLES = ["rates", "old_rates"]


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture(scope="module")
def products(tables):
    """Return product rows with nulls, exact duplicates and duplicate ids with conflicting values."""
    df = select_comparison_columns(tables["product_versions"])
    changed_type_df = df.filter("id % 5 = 0").withColumn("ptype_id", lit(9))
    changed_quantity_df = df.filter("id % 7 = 0").withColumn("total_quantity", lit(9))
    return df.union(changed_type_df).union(changed_quantity_df)


@pytest.fixture(scope="module")
def due(spark):
    versions = [(18, 17, 5, 3), (17, 17, 3, 3), (16, 9, 3, -1), (12, 8, 2, 1)]
    merges_df = frame(
        spark, versions, **dict.fromkeys(PRODUCT_ROLES + RATE_ROLES, "bigint")
    )
    return PendingComparisons(merges_df, merges_df.collect())


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the partitioning keys of each hash shuffle in the final plan.

    The DataFrame passed to it must already have been collected.
    """

    def get_shuffle_keys(df):
        capsys.readouterr()
        df.explain()
        plan = re.sub(
            r"#\d+L?", "", capsys.readouterr().out.partition("== Initial Plan ==")[0]
        )
        return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)

    return get_shuffle_keys


@pytest.mark.parametrize(
    ("measures", "per_product", "shuffles"),
    # Without the quantity, a product's rows become duplicates and are merged before it is counted.
    [(ALL_MEASURES, False, 2), (PRODUCT_MEASURES, True, 2), (COST_AND_PRICE, False, 3)],
)
def test_edge_case_rows_are_deduplicated_and_paired_in_one_shuffle_per_side(
    tables, products, due, shuffles_of, measures, per_product, shuffles
):
    build_pairs = partial(distinct_pairs, measures=measures, per_product=per_product)
    rates = batched_rates = None
    if measures == ALL_MEASURES:
        shipping_df = get_zone_rates(tables["shipping_versions"], 1)
        rates = ShippingRates(
            *(due.snapshots(shipping_df, role) for role in RATE_ROLES)
        )
        batched_rates = ShippingRates(*due.folded(shipping_df, RATE_ROLES))
    snapshots = (due.snapshots(products, role) for role in PRODUCT_ROLES)
    unbatched_df = build_pairs(*snapshots, rates=rates, by=["version_no"])
    batched_df = build_pairs(
        *due.folded(products, PRODUCT_ROLES), rates=batched_rates, by=["block"]
    )
    batched_df = due.by_merge(batched_df).select(unbatched_df.columns)
    assert to_multiset(batched_df.collect()) == to_multiset(unbatched_df.collect())
    assert len(shuffles_of(batched_df)) == shuffles


@pytest.mark.parametrize("has_hot_part", [False, True])
def test_batching_and_storefront_filter_share_shuffle_unless_key_is_skewed(
    tables, products, due, shuffles_of, configure, monkeypatch, has_hot_part
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("partpulse.streaming.alerts.materialize", lambda df: df)
    if has_hot_part:
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    storefront_filter = make_storefront_filter(tables, DEFAULTS)
    (actual_df,) = due.folded(products, ["version_no"], storefront_filter)
    expected_df = storefront_filter(*due.folded(products, ["version_no"])).select(
        actual_df.columns
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())
    assert sum("today_price" in keys for keys in shuffles_of(actual_df)) == has_hot_part


def test_skewed_key_is_preaggregated_and_pairs_are_distributed_across_partitions(
    spark, monkeypatch
):
    id_cols = (
        "manufacturer_id",
        "ptype_id",
        "ptype_group_id",
        "today_vendor_id",
        "original_vendor_id",
    )
    constant_exprs = (
        f"id DIV 30000 AS {name}"
        for name in (*id_cols, "mpn", "total_quantity", "today_cost")
    )
    offers_df = spark.range(30_000).selectExpr(
        *constant_exprs,
        "id",
        "id % 300 AS today_price",
        "struct(1L AS lane_0, 0L AS lane_1) AS copies",
    )
    monkeypatch.setattr(joins, "PAIRS_PER_PIECE", 300)
    pairs_df = distinct_pairs(offers_df, offers_df, PRODUCT_MEASURES, per_product=False)
    partition_counts = collect(
        pairs_df.groupBy(spark_partition_id(), "lane", "products", "copies").count()
    )
    assert {row[1:4] for row in partition_counts} == {(0, 100, 100**2)}
    partition_sizes = [row[-1] for row in partition_counts]
    assert sum(partition_sizes) == 300**2 > 4 * max(partition_sizes)
