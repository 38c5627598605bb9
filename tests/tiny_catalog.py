"""Helpers for building a minimal two-version catalog with every part listed on the storefront."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from partpulse.plans.commits import LOAD_OPERATIONS
from tests.awkward_tables import NOW
from tests.support import write_tables


def make_product_versions(
    id_: int,
    brand: int,
    old_amount: str,
    new_amount: str,
    mpn: str = "",
    stock: int = 1,
) -> list[dict]:
    """Return two product versions, with cost and price going from ``old_amount`` to ``new_amount``. The vendor ID is 100 + brand."""
    return [
        {
            "version_no": version,
            "id": id_,
            "manufacturer_id": brand,
            "mpn": mpn or f"P{id_}",
            "original_vendor_id": 100 + brand,
            "today_vendor_id": 100 + brand,
            "total_quantity": stock,
            "today_cost": Decimal(amount),
            "today_price": Decimal(amount),
            "forsale": "yes",
        }
        for version, amount in ((1, old_amount), (2, new_amount))
    ]


def write_catalog(
    input_dir: Path, *offers: list[dict], **table_overrides: list[dict]
) -> str:
    products = [row for rows in offers for row in rows]
    listings = {row["id"]: {**row, "sku": row["mpn"]} for row in products}
    tables = {
        "table_commits": [
            {
                "source_table": table,
                "version_no": version,
                "commit_op": operation,
                "commit_ts": commit_ts,
            }
            for table, operation in LOAD_OPERATIONS.items()
            for version, commit_ts in ((1, NOW - timedelta(days=1)), (2, NOW))
        ],
        "product_versions": products,
        "product_source": products,
        "mpn_product": list(listings.values()),
        "product_vehicle": [
            {"product_id": product_id, "vehicle_id": 1} for product_id in listings
        ],
        "catalog_domain": [{"catalog_vehicle_id": 1, "storefront": "cars.example"}],
    }
    return write_tables(input_dir, tables | table_overrides)
