import random
from decimal import Decimal

import pytest

from partpulse.functions.calendar import HOUR
from partpulse.operators import pairing
from partpulse.operators.entities import catalog_sizes
from partpulse.operators.history import stock_steps
from partpulse.operators.joins import salted_join
from partpulse.plans.commits import LOAD_OPERATIONS
from partpulse.registry import QUERIES
from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.store import Store
from partpulse.streaming.activity import on_time_agent_kpis_stream
from partpulse.streaming.alerts import PRICE_ALERTS, price_alert_on_commit
from partpulse.streaming.products import live_catalog_upsert_stream, stock_flips_stream
from partpulse.streaming.revenue import DAILY_REVENUE, daily_revenue_stream
from tests.awkward_tables import NOW, generate_edge_case_tables
from tests.support import (
    SimulatedFailure,
    add_table_file,
    assert_matches_statement,
    collect,
    write_tables,
)
from tests.tiny_catalog import make_product_versions, write_catalog

STREAM_SOURCE_TABLES = {
    "hourly_agent_kpis_stream": "agent_activity",
    "daily_leaderboard_stream": "agent_activity",
    "live_catalog_upsert_stream": "product_versions",
    "stock_flips_stream": "product_versions",
    "daily_revenue_stream": "revenue_lines",
    "catalog_alert_on_commit": "table_commits",
}


def sale(day):
    return {
        "order_type": "Sale",
        "order_date": NOW.date().replace(day=day),
        "brand": "A",
    }


def test_stock_flips_handle_ordered_versions_split_across_batches(
    spark, tmp_path, output_dir
):
    rows = sorted(
        generate_edge_case_tables(seed=2)["product_versions"],
        key=lambda row: row["version_no"],
    )
    input_dir = write_tables(tmp_path / "input", {})
    for batch in (rows[:500], rows[495:1_100], rows[1_100:]):
        add_table_file(input_dir, "product_versions", batch)
        flips = stock_flips_stream(spark, input_dir, output_dir)
    assert_matches_statement(flips, "stock_flips_stream", input_dir)


def test_new_commits_do_not_rewrite_existing_alerts(spark, tmp_path, output_dir):
    tables = generate_edge_case_tables(seed=3)
    early_commits = [
        row for row in tables["table_commits"] if row["commit_ts"] < NOW - 10 * HOUR
    ]
    input_dir = write_tables(
        tmp_path / "input", tables | {"table_commits": early_commits}
    )
    price_alert_on_commit(spark, input_dir, output_dir)
    initial_paths = Store(spark, output_dir, "price_alert_on_commit").paths(
        PRICE_ALERTS
    )

    add_table_file(
        input_dir,
        "table_commits",
        [row for row in tables["table_commits"] if row not in early_commits],
    )
    alerts = price_alert_on_commit(spark, input_dir, output_dir)
    assert_matches_statement(alerts, "price_alert_on_commit", input_dir)
    current_paths = Store(spark, output_dir, "price_alert_on_commit").paths(
        PRICE_ALERTS
    )
    assert initial_paths and set(initial_paths) < set(current_paths)


def write_daily_loads(input_dir, days):
    """Write daily loads of ten products, each with one price rise and no rate every third load."""
    commits = [
        {
            "source_table": table,
            "version_no": day,
            "commit_op": operation,
            "commit_ts": commit_ts,
        }
        for table, operation in LOAD_OPERATIONS.items()
        for day, commit_ts in enumerate(
            NOW - 24 * days_ago * HOUR for days_ago in reversed(range(days))
        )
    ]
    products, rates = [], []
    for id_ in range(1, 11):
        old_row, new_row = make_product_versions(id_, id_ % 2, "10", "12")
        rate = {
            "product_id": id_,
            "vendor_id": new_row["today_vendor_id"],
            "shipping_zone_id": 1,
        }
        for day in range(days):
            products.append(
                (old_row if day < 2 * id_ else new_row) | {"version_no": day}
            )
            rates += [rate | {"version_no": day, "shipping_cost": Decimal(3)}] * (
                (day + id_) % 3
            )
    return write_catalog(
        input_dir, products, table_commits=commits, shipping_versions=rates
    )


@pytest.mark.parametrize(
    ("name", "states"), [("price_alert_on_commit", 2), ("catalog_alert_on_commit", 4)]
)
def test_product_is_joined_once_per_state_and_block_not_per_merge(
    spark, tmp_path, monkeypatch, name, states
):
    join_input_sizes = []

    def spy_salted_join(left, right, *args):
        join_input_sizes.extend([left.count(), right.count()])
        return salted_join(left, right, *args)

    monkeypatch.setattr(pairing, "salted_join", spy_salted_join)
    input_dir = write_daily_loads(tmp_path, days=21)
    num_products = 10
    num_blocks = 2
    alerts = QUERIES[name](spark, input_dir)
    assert_matches_statement(alerts, name, input_dir)
    assert {row.version_no for row in alerts.collect()} >= set(range(2, 21, 2))
    assert 0 < max(join_input_sizes) <= num_products * states * num_blocks


def test_catalog_size_is_computed_only_for_vendors_with_enough_price_increases(
    spark, tmp_path, monkeypatch
):
    def spy_catalog_sizes(catalog, *args):
        counted_vendor_ids.update(row.today_vendor_id for row in catalog.collect())
        return catalog_sizes(catalog, *args)

    def make_offer(id_, brand, **overrides):
        return [
            row | overrides for row in make_product_versions(id_, brand, "10", "12")
        ]

    offers = [
        make_product_versions(1, 1, "10", "12") * 2,
        make_product_versions(2, 2, "10", "10"),
        make_product_versions(3, 3, "10", "12"),
    ]
    offers += [
        make_offer(4, 1, forsale=None),
        make_offer(5, 1, mpn=None),
        make_offer(6, 1, today_vendor_id=None),
    ]
    offers += [make_offer(id_, 3, forsale="no") for id_ in range(10, 30)]
    counted_vendor_ids = set()
    monkeypatch.setattr("partpulse.operators.alerts.catalog_sizes", spy_catalog_sizes)
    alerts = price_alert_on_commit(spark, write_catalog(tmp_path, *offers))
    actual = sorted(collect(alerts.select("entity_id", "total_mpn", "price_up_share")))
    assert actual == [(1, 1, 100.0), (3, 1, 100.0), (101, 2, 50.0)]
    assert counted_vendor_ids == {101, 103}


def test_batch_replay_is_idempotent_after_failure_following_publish(
    spark, tmp_path, output_dir, monkeypatch
):
    input_dir = write_tables(tmp_path / "input", {"revenue_lines": [sale(1), sale(1)]})
    original_publish = HadoopFileSystem.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise SimulatedFailure("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped by"):
        patch.setattr(HadoopFileSystem, "publish", publish_then_fail)
        daily_revenue_stream(spark, input_dir, output_dir)
    daily_revenue = daily_revenue_stream(spark, input_dir, output_dir)
    assert collect(daily_revenue.select("line_count")) == [(2,), (2,)]


def test_batch_rewrites_only_affected_week_partitions(spark, tmp_path, output_dir):
    input_dir = write_tables(tmp_path / "input", {"revenue_lines": [sale(2), sale(16)]})
    daily_revenue_stream(spark, input_dir, output_dir)
    unaffected_path, affected_path = Store(spark, output_dir, "daily_revenue").paths(
        DAILY_REVENUE
    )
    add_table_file(input_dir, "revenue_lines", [sale(17)])
    assert daily_revenue_stream(spark, input_dir, output_dir).count() == 6
    store = Store(spark, output_dir, "daily_revenue")
    assert unaffected_path in store.paths(DAILY_REVENUE)
    assert store.unused_paths() == [
        affected_path,
        f"{store.root}/_index/000000000001.json",
    ]


def test_stream_fails_to_resume_without_checkpoint(spark, awkward_dir, output_dir):
    with Store(spark, output_dir, "daily_revenue").revise(batch_id=3):
        pass
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        daily_revenue_stream(spark, awkward_dir, output_dir)


def test_late_row_recomputes_only_affected_product(
    spark, tmp_path, output_dir, monkeypatch
):
    def make_stock_row(id_, version, stock):
        return {
            "id": id_,
            "version_no": version,
            "total_quantity": stock,
            "forsale": "yes",
        }

    def spy_stock_steps(levels):
        recomputed_ids.update(row.id for row in levels.collect())
        return stock_steps(levels)

    stock_rows = [
        make_stock_row(1, 1, 5),
        make_stock_row(1, 3, 5),
        make_stock_row(2, 1, 5),
        make_stock_row(2, 3, 0),
    ]
    input_dir = write_tables(tmp_path / "input", {"product_versions": stock_rows})
    recomputed_ids = set()
    stock_flips_stream(spark, input_dir, output_dir)
    add_table_file(input_dir, "product_versions", [make_stock_row(1, 2, 0)])
    monkeypatch.setattr("partpulse.streaming.products.stock_steps", spy_stock_steps)
    flips = stock_flips_stream(spark, input_dir, output_dir).select(
        "id", "version_no", "flip"
    )
    expected = [(1, 2, "out_of_stock"), (1, 3, "in_stock"), (2, 3, "out_of_stock")]
    assert sorted(collect(flips)) == expected and recomputed_ids == {1}
