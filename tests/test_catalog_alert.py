"""Tests for the catalog alert, using a dataset small enough to verify by hand."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from partpulse.plans.price_moves import clipped_mean_change
from partpulse.plans.views import alert_views_for_sql
from tests.awkward_tables import NOW
from tests.support import collect
from tests.tiny_catalog import make_product_versions, write_catalog


def make_changed_product(id_, brand=1, was=None, **new_values):
    """Build the old and new versions of a product with cost 100, price 100 and quantity 1.

    `was` overrides fields of the old version, and `new_values` those of the new version.
    """
    old, new = make_product_versions(id_, brand, "100", "100")
    return [old | (was or {}), new | new_values]


def make_shipping_rate(id_, version, price):
    amounts = {"shipping_cost": Decimal(4), "shipping_price": Decimal(price)}
    key = {"product_id": id_, "vendor_id": 101, "shipping_zone_id": 1}
    return {"version_no": version, **key, **amounts}


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory):
    return write_catalog(
        tmp_path_factory.mktemp("catalog"),
        make_changed_product(1, was={"total_quantity": 0}),
        *(make_changed_product(id_, total_quantity=0) for id_ in (2, 3)),
        *(
            make_changed_product(id_, today_cost=Decimal(90), today_price=Decimal(101))
            for id_ in (4, 5, 6)
        ),
        make_changed_product(7, today_price=Decimal("100.01")),
        *(make_changed_product(id_) for id_ in range(8, 17)),
        make_changed_product(20, brand=2, today_cost=Decimal(150)),
        make_changed_product(30, brand=3, today_cost=None),
        # The shipping rate is removed for product 8, added for 9, and increased for 10.
        shipping_versions=[
            make_shipping_rate(8, 1, 5),
            make_shipping_rate(9, 2, 5),
            make_shipping_rate(10, 1, 5),
            make_shipping_rate(10, 2, 6),
        ],
        catalog_names=[{"entity_kind": "brand", "entity_id": 2, "entity_name": "Best"}],
        revenue_lines=[
            {"order_type": "Sale", "order_date": NOW.date(), "brand": "Best"}
        ],
    )


def read_attachment_rows(message, sheet_index):
    sheet_dir = Path(
        message["attachments"][0]["sheets"][sheet_index]["path"].removeprefix("file:")
    )
    files = sorted(sheet_dir.glob("part-*"))
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def test_views_support_ad_hoc_sql_and_are_replaced_on_reregistration(
    spark, catalog_dir, tmp_path
):
    session = spark.newSession()
    sql = "SELECT sum(out_of_stock_mark) FROM inventory_changes"
    assert collect(alert_views_for_sql(session, catalog_dir, sql=sql)) == [(2,)]
    alert_views_for_sql(session, write_catalog(tmp_path, make_changed_product(1)))
    assert collect(session.sql(sql)) == [(0,)]


def test_maximum_price_increase_is_clipped_as_outlier(spark, tmp_path):
    typical_products = (
        make_product_versions(id_, 1, "100", "101") for id_ in range(20)
    )
    data_dir = write_catalog(
        tmp_path,
        *typical_products,
        make_product_versions(99, 1, "0.01", "9999999999999999.99"),
    )
    (row,) = clipped_mean_change(spark, data_dir).collect()
    assert (row.change_count, row.kept_count, row.clipped_mean) == (21, 20, 1.0)
    assert row.plain_mean == pytest.approx(1e20 / 21)
