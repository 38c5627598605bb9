from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import pytest

from partpulse.operators.sketches import approx_distinct
from partpulse.plans.catalog import approx_catalog_sizes, approx_storefront_coverage
from partpulse.plans.product_history import approx_change_quantiles
from partpulse.statements import load_statement
from tests.support import collect, round_half_up, query_duckdb


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_estimates(df, data_dir, sql, exact_columns):
    """Assert that the first `exact_columns` columns match the SQL result exactly.

    The remaining columns are estimates and may differ by 5% or 3, whichever is larger.
    """
    rows = collect(df)
    expected = {
        row[:exact_columns]: row[exact_columns:]
        for row in query_duckdb(data_dir, sql)[1]
    }
    assert sorted(row[:exact_columns] for row in rows) == sorted(expected)
    for row in rows:
        for estimate, exact in zip(
            row[exact_columns:], expected[row[:exact_columns]], strict=True
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 3) and (
                estimate == 0
            ) == (exact == 0)


def test_catalog_size_estimates(spark, data_dir):
    sql = """
        SELECT version_no, kind, entity, count(*), count(DISTINCT mpn)
        FROM product_versions
        UNPIVOT (entity FOR kind IN (manufacturer_id AS brand, today_vendor_id AS vendor))
        GROUP BY ALL"""
    assert_estimates(
        approx_catalog_sizes(spark, data_dir), data_dir, sql, exact_columns=4
    )


def test_storefront_coverage_estimates(spark, data_dir):
    sql = f"""
        SELECT storefront, manufacturer_id, count(DISTINCT mpn), count(DISTINCT vehicle_id)
        FROM ({load_statement("storefront_chains")}) GROUP BY ALL"""
    assert_estimates(
        approx_storefront_coverage(spark, data_dir), data_dir, sql, exact_columns=2
    )


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    df = spark.range(4_000_000).selectExpr("id % 20 AS part", "id % 2000000 AS value")
    for _, estimate in df.groupBy("part").agg(approx_distinct("value")).collect():
        assert estimate == pytest.approx(100_000, rel=0.03)


def test_change_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""
        WITH states AS ({load_statement("amount_states")})
        SELECT n.ptype_group_id, metric, n.amount, o.amount
        FROM states n JOIN states o USING (id, metric)
        WHERE o.version_no = n.previous_version AND n.amount <> o.amount AND o.amount <> 0"""
    changes = defaultdict(list)
    for category, metric, new_amount, old_amount in query_duckdb(data_dir, sql)[1]:
        if pct := round_half_up(
            100 * Fraction(new_amount - old_amount) / Fraction(old_amount)
        ):
            changes[category, metric].append(float(pct))

    rows = collect(approx_change_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(pcts) for key, pcts in changes.items()
    }
    for category, metric, count, *estimates in rows:
        ordered = sorted(changes[category, metric])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
            ranks = range(
                bisect_left(ordered, estimate) + 1, bisect_right(ordered, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
