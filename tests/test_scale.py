"""Check physical plans and partitioning to verify that jobs scale to large, skewed input."""

import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from partpulse.operators import joins
from partpulse.operators.joins import (
    count_copies_for_join,
    measure_key_skew,
    aggregate_per_key,
    salted_join,
)
from partpulse.operators.pairing import (
    ALL_MEASURES,
    PRODUCT_MEASURES,
    ShippingRates,
    SharedJoinInputs,
    distinct_pairs,
    pair_rows,
)
from partpulse.operators.storefront import StorefrontLinks
from partpulse.plans.catalog import for_sale_snapshot_as_of
from partpulse.plans.price_moves import price_changes
from partpulse.plans.revenue import daily_top_brands, top_brands
from partpulse.plans.stock_value import stock_value_bridge
from partpulse.sources.tables import InputTables
from tests.support import collect
from tests.tiny_catalog import make_product_versions, write_catalog


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def final_plan_of(plan_of, configure):
    # Stop AQE from pruning empty branches: they were executed, so they must appear in the plan.
    rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    configure({"spark.sql.adaptive.optimizer.excludedRules": rule})

    def run_and_explain(df):
        df.collect()
        return plan_of(df).partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def everything_is_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_comparison_prunes_to_two_version_partitions(
    spark, sample_dir, tmp_path, final_plan_of
):
    products = InputTables(spark, sample_dir)["product_versions"]
    products.write.partitionBy("version_no").parquet(
        str(tmp_path / "product_versions.parquet")
    )
    for table in ("table_commits.parquet", "catalog_names.parquet"):
        (tmp_path / table).symlink_to(Path(sample_dir, table))
    scans = find_file_scans(
        final_plan_of(price_changes(spark, str(tmp_path))), "product_versions"
    )
    scanned_versions = {
        re.search(r"PartitionFilters: [^\]]*version_no#\d+L = (\d+)", s)[1]
        for s in scans
    }
    assert len(scanned_versions) == 2
    assert sum("today_price" in scan for scan in scans) == 2
    assert not any("original_price" in scan for scan in scans)


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize(
    ("query", "snapshots"),
    [(for_sale_snapshot_as_of, 1)],
)
def test_each_snapshot_is_scanned_once_without_sort_aggregate(
    spark, sample_dir, final_plan_of, query, snapshots
):
    plan = final_plan_of(query(spark, sample_dir))
    assert [
        len(find_file_scans(plan, f"{t}_versions")) for t in ("product", "shipping")
    ] == [snapshots] * 2
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(("products", "tasks"), [(100, 10), (300, 30)])
def test_stock_value_partition_count_scales_with_product_count(
    spark, tmp_path, monkeypatch, final_plan_of, products, tasks
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    input_dir = write_catalog(
        tmp_path,
        *(make_product_versions(id_, 1, "10", "12") for id_ in range(products)),
    )
    bridge = stock_value_bridge(spark, input_dir)
    _, brand_exchange, product_exchange = final_plan_of(bridge).split(
        "Exchange hashpartitioning"
    )
    assert re.match(r"\(version_no#\d+L, manufacturer_id#\d+L, \d+\)", brand_exchange)
    assert re.match(
        rf"\(id#\d+L, manufacturer_id#\d+L, {tasks}\), REPARTITION_BY_NUM",
        product_exchange,
    )
    assert "Aggregate" not in product_exchange
    assert collect(bridge) == [
        (2, 1, 1, 10 * products, 0, 0, 0, 2 * products, 12 * products)
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(daily_top_brands(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_on_hot_key_uses_skew_join(spark, plan_of, how):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    lookup_df = aggregate_per_key(
        spark.range(50_000).selectExpr("id AS key"), ["key"], F.count("*").alias("n")
    )
    checksum = skewed_df.join(lookup_df, "key", how).selectExpr("max(hash(*))")
    checksum.collect()
    assert "skew=true" in plan_of(checksum)


@pytest.mark.usefixtures("everything_is_large")
def test_hot_vehicle_id_uses_skew_join(spark, plan_of):
    listings = spark.range(300).selectExpr(
        "id", "string(id) AS sku", "1L AS manufacturer_id"
    )
    links = StorefrontLinks(
        listings.selectExpr("sku AS mpn", "manufacturer_id"),
        listings,
        spark.range(0, 600_000, 1, 8).selectExpr(
            "id AS product_id", "if(id % 3 = 0, 0, id) AS vehicle_id"
        ),
        spark.range(1).selectExpr(
            "id AS catalog_vehicle_id", "'cars.example' AS storefront"
        ),
    )
    parts = links.parts("cars.example")
    assert len(parts.collect()) == 100
    assert "skew=true" in plan_of(parts)


def assert_no_partition_skew(df, expected_count):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < expected_count / 4


def make_hot_key_products(spark, num_rows, id_="id", price="id + 1"):
    """Return products that all share the same join key."""
    id_columns = (
        "manufacturer_id",
        "ptype_id",
        "ptype_group_id",
        "today_vendor_id",
        "original_vendor_id",
    )
    constant_exprs = (
        f"id DIV {num_rows} AS {name}"
        for name in (*id_columns, "mpn", "total_quantity", "today_cost")
    )
    return spark.range(num_rows).selectExpr(
        *constant_exprs, f"{price} AS today_price", f"{id_} AS id"
    )


def test_salted_join_spreads_high_fanout_key_across_partitions(spark):
    left = spark.range(24_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    right = left.withColumnRenamed("id", "other")
    assert_no_partition_skew(salted_join(left, right, ["key"]), 8_000**2 + 16_000)


def test_pairing_duplicates_of_one_product_avoids_skew(spark):
    duplicates_df = make_hot_key_products(spark, 3_000, id_="0", price="5")
    assert_no_partition_skew(
        pair_rows(duplicates_df, duplicates_df, PRODUCT_MEASURES), 3_000**2
    )


@pytest.mark.parametrize("pair", [pair_rows, distinct_pairs])
def test_pairing_many_rates_of_one_product_avoids_skew(spark, pair):
    product = make_hot_key_products(spark, 1)
    rates = spark.range(3_000).selectExpr(
        "id AS shipping_cost", "id AS shipping_price", "id DIV 3000 AS today_vendor_id"
    )
    rates = rates.withColumn("id", col("today_vendor_id"))
    assert_no_partition_skew(
        pair(product, product, ALL_MEASURES, rates=ShippingRates(rates, rates)),
        3_000**2,
    )


def test_shared_join_inputs_avoid_skew_in_every_pairing(spark):
    offers = make_hot_key_products(spark, 3_000)
    shared_inputs = SharedJoinInputs()
    for build_pairs in (distinct_pairs, pair_rows):
        assert_no_partition_skew(
            build_pairs(offers, offers, PRODUCT_MEASURES, shared=shared_inputs),
            3_000**2,
        )


def test_only_hot_key_rows_are_shuffled_twice(spark, final_plan_of):
    uniform_df = spark.range(1, 200).selectExpr("id % 100 AS key")
    skewed_df = spark.range(60_000).selectExpr("if(id < 100, id, 7) AS key")
    assert collect(uniform_df.filter(measure_key_skew(skewed_df, ["key"]).is_hot)) == [
        (7,),
        (7,),
    ]
    left, right = count_copies_for_join([uniform_df, skewed_df], ["key"])
    joined_df = left.join(right, "key")
    assert final_plan_of(joined_df).count("Exchange hashpartitioning") == 3
    assert {(0, 1, 1), (7, 2, 59_901), (8, 2, 1)} < set(collect(joined_df))


@pytest.mark.parametrize(("current", "previous"), [(1_000, 20_000), (40, 400_000)])
def test_asymmetric_join_avoids_skew_and_emits_each_pair_once(spark, current, previous):
    pairs = distinct_pairs(
        make_hot_key_products(spark, current),
        make_hot_key_products(spark, previous),
        PRODUCT_MEASURES,
    )
    assert_no_partition_skew(pairs, current * previous)
    checksum = sum(range(current + 1)) * sum(range(previous + 1))
    assert collect(pairs.selectExpr("sum(current_price * previous_price)")) == [
        (checksum,)
    ]


def test_summary_pairing_joins_distinct_amounts_per_key(spark):
    offers = make_hot_key_products(spark, 300_000, price="id % 3")
    pairs = distinct_pairs(offers, offers, PRODUCT_MEASURES, per_product=False)
    assert collect(pairs.select("products", "copies")) == [(100_000, 10**10)] * 9


def test_million_duplicates_collapse_to_one_weighted_pair(spark):
    id_columns = (
        "manufacturer_id",
        "ptype_id",
        "ptype_group_id",
        "today_vendor_id",
        "original_vendor_id",
    )
    constant_columns = dict.fromkeys(
        [*id_columns, "id", "mpn", "total_quantity"], least("id", lit(1))
    )
    columns_with_rate_copies = {**constant_columns, "copies": lit(1_000_000)}
    duplicates_df = spark.range(1, 1_000_001).withColumns(columns_with_rate_copies)
    current, previous = (
        duplicates_df.withColumns(
            dict.fromkeys(["today_cost", "today_price"], lit(Decimal(amount)))
        )
        for amount in (110, 100)
    )
    pairs = distinct_pairs(current, previous, PRODUCT_MEASURES)
    assert collect(pairs.select("price_pct", "copies")) == [(10.0, 10**24)]
