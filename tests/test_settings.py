"""Check that each setting changes a job's output only when it is overridden."""

from datetime import timedelta

import pytest

from partpulse import Settings
from partpulse.functions.calendar import DAY
from partpulse.plans.commits import LOAD_OPERATIONS
from partpulse.plans.price_moves import price_changes
from partpulse.plans.revenue import top_brands
from tests.awkward_tables import NOW
from tests.support import collect
from tests.tiny_catalog import make_product_versions, write_catalog


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write loads committed three days ago, ten minutes ago and now, priced 100, 150 and 200."""
    commit_times = {0: NOW - 3 * DAY, 1: NOW - timedelta(minutes=10), 2: NOW}
    oldest_row = make_product_versions(1, 1, "100", "100")[0] | {"version_no": 0}
    sales = [("A", "Sale", 0), ("Later", "Sale", 1), ("Lower", "sale", 0)]
    return write_catalog(
        tmp_path_factory.mktemp("settings"),
        [oldest_row, *make_product_versions(1, 1, "150", "200")],
        table_commits=[
            {
                "source_table": table,
                "version_no": version,
                "commit_op": operation,
                "commit_ts": commit_ts,
            }
            for table, operation in LOAD_OPERATIONS.items()
            for version, commit_ts in commit_times.items()
        ],
        catalog_names=[{"entity_kind": "brand", "entity_id": 1, "entity_name": "A"}],
        revenue_lines=[
            {
                "brand": brand,
                "order_type": order_type,
                "order_date": NOW.date() + day_offset * DAY,
            }
            for brand, order_type, day_offset in sales
        ],
    )


@pytest.mark.parametrize(
    ("query", "column", "given", "by_default", "when_given"),
    [
        (price_changes, "previous_price", {"settle_seconds": 300}, [200], [150]),
        (price_changes, "previous_price", {"allow_self_baseline": False}, [200], [150]),
        (top_brands, "brand", {"sales_through": NOW.date()}, ["A", "Later"], ["A"]),
        (
            top_brands,
            "brand",
            {"catalog_alert_order_type": "sale"},
            ["A", "Later"],
            ["Lower"],
        ),
    ],
)
def test_setting_override_changes_output(
    spark, data_dir, query, column, given, by_default, when_given
):
    for settings, expected in (
        (Settings(), by_default),
        (Settings(**given), when_given),
    ):
        assert (
            sorted(row[column] for row in query(spark, data_dir, settings).collect())
            == expected
        )
