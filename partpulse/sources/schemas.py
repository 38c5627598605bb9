"""Schemas of the input tables."""

from pyspark.sql import DataFrame

from partpulse.functions.ratios import MONEY

SCHEMAS: dict[str, dict[str, str]] = {
    # The commit log of the versioned tables.
    "table_commits": {
        "source_table": "string",
        "version_no": "bigint",
        "commit_ts": "timestamp",
        "commit_op": "string",
    },
    # A full snapshot of the product table for each stored version.
    "product_versions": {
        "version_no": "bigint",
        "id": "bigint",
        "manufacturer_id": "bigint",
        "mpn": "string",
        "ptype_id": "bigint",
        "ptype_group_id": "bigint",
        "original_vendor_id": "bigint",
        "original_price": MONEY,
        "original_cost": MONEY,
        "today_vendor_id": "bigint",
        "total_quantity": "bigint",
        "today_cost": MONEY,
        "today_price": MONEY,
        "forsale": "string",
    },
    # A full snapshot of the shipping rates for each stored version.
    "shipping_versions": {
        "version_no": "bigint",
        "vendor_id": "bigint",
        "product_id": "bigint",
        "shipping_zone_id": "int",
        "shipping_price": MONEY,
        "shipping_cost": MONEY,
    },
    # Brand, vendor and category names, with each vendor's aliases in the revenue data.
    "catalog_names": {
        "entity_kind": "string",
        "entity_id": "bigint",
        "entity_name": "string",
        "source_names": "array<string>",
    },
    # The four tables that join a part to a storefront: supplier feed, listing, vehicle, domain.
    "product_source": {"mpn": "string", "manufacturer_id": "bigint"},
    "mpn_product": {"id": "bigint", "sku": "string", "manufacturer_id": "bigint"},
    "product_vehicle": {"product_id": "bigint", "vehicle_id": "bigint"},
    "catalog_domain": {"catalog_vehicle_id": "bigint", "storefront": "string"},
    # Promotion periods per product.
    "promotions": {
        "product_id": "bigint",
        "start_date": "timestamp",
        "end_date": "timestamp",
    },
    # Booked order lines. Brands and vendors are referenced by name, not by id.
    "revenue_lines": {
        "order_id": "bigint",
        "order_date": "date",
        "order_type": "string",
        "brand": "string",
        "vendor": "string",
        "gross_revenue": MONEY,
    },
    # One record per handled contact. Redelivered records are exact duplicates.
    "agent_activity": {
        "activity_id": "bigint",
        "ts": "timestamp",
        "received_ts": "timestamp",
        "sales_region": "string",
        "agent_no": "bigint",
        "agent_name": "string",
        "team_no": "bigint",
        "team_name": "string",
        "supervisor_name": "string",
        "order_id": "bigint",
        "order_count": "bigint",
        "gross_revenue": MONEY,
        "interactions": "bigint",
    },
    # Email recipients for each report.
    "recipients": {
        "audience": "string",
        "email": "string",
        "recipient_type": "string",
        "activ": "string",
    },
}

PRODUCT_ATTRIBUTES = tuple(
    c for c in SCHEMAS["product_versions"] if c not in ("version_no", "id")
)


def get_column_types(table: str, *column_names: str) -> dict[str, str]:
    """Return the types of selected input columns, for reuse in an output schema."""
    return {name: SCHEMAS[table][name] for name in column_names}


def to_ddl(schema: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{c}` AS {data_type}) AS `{c}`" for c, data_type in schema.items())
    )
