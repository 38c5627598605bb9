"""Map parts to the storefronts that show them.

A part is on a storefront if it appears in a supplier feed, it has a listing, the listing fits a
vehicle, and the storefront shows that vehicle. Each step is deduplicated on its keys before the
next join, so a listing that fits thousands of vehicles counts once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from partpulse.operators.joins import find_common_keys, aggregate_per_key

PART_KEY = ["mpn", "manufacturer_id"]


@dataclass(frozen=True)
class StorefrontLinks:
    """The four link tables, in join order from part to storefront."""

    product_source: DataFrame
    mpn_product: DataFrame
    product_vehicle: DataFrame
    catalog_domain: DataFrame

    def parts(self, storefront: str) -> DataFrame:
        """Return the distinct parts on one storefront."""
        visible_fitments = self._fitments().join(
            self._vehicles(storefront), "vehicle_id", "left_semi"
        )
        visible_listings = self._listings().join(
            visible_fitments.select("listing_id").distinct(), "listing_id"
        )
        return find_common_keys(visible_listings, self.product_source, PART_KEY)

    def mark(self, df: DataFrame, storefront: str) -> DataFrame:
        """Add an ``on_storefront`` flag indicating whether the storefront shows the row's part."""
        joined = df.join(_mark_on_storefront(self.parts(storefront)), PART_KEY, "left")
        return joined.withColumn("on_storefront", isnotnull("on_storefront"))

    def keep(
        self, df: DataFrame, storefront: str, parts: DataFrame | None = None
    ) -> DataFrame:
        """Filter to the rows that ``mark`` would flag, using precomputed ``parts`` if given."""
        parts = self.parts(storefront) if parts is None else parts
        return _mark_on_storefront(df.join(parts, PART_KEY, "left_semi"))

    def spread(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``storefront`` that shows its part, with ``on_storefront`` set."""
        return _mark_on_storefront(df.join(self.parts_by_storefront(), PART_KEY))

    def parts_by_storefront(self) -> DataFrame:
        """Return the distinct parts on every storefront."""
        fitments = self._fitments().join(self._storefront_vehicles(), "vehicle_id")
        storefront_listings = fitments.select("listing_id", "storefront").distinct()
        joined = self._sourced_listings().join(storefront_listings, "listing_id")
        return joined.select("storefront", "manufacturer_id", "mpn").distinct()

    def chains(self) -> DataFrame:
        """Join all four link tables into rows of part, ``vehicle_id`` and storefront."""
        part_fitments = self._fitments().join(self._sourced_listings(), "listing_id")
        return part_fitments.join(self._storefront_vehicles(), "vehicle_id")

    def gaps(self, products: DataFrame, storefront: str) -> DataFrame:
        """Return products missing from the storefront, with the first unmatched join as ``gap``."""
        vehicles = self._vehicles(storefront).withColumn("shown", lit(True))
        fitments = self._fitments().join(vehicles, "vehicle_id", "left")
        listing_visibility = fitments.groupBy("listing_id").agg(
            expr("count(shown) > 0 AS shown")
        )
        listings = self._listings().join(listing_visibility, "listing_id", "left")
        link_flags = listings.selectExpr(
            *PART_KEY, "true AS listed", "shown"
        ).unionByName(
            self.product_source.selectExpr(*PART_KEY, "true AS sourced"),
            allowMissingColumns=True,
        )
        part_flags = aggregate_per_key(
            link_flags,
            PART_KEY,
            *(F.max(flag).alias(flag) for flag in ("sourced", "listed", "shown"))
        )
        gap_reason = (
            when(isnull("sourced"), "no_source")
            .when(isnull("listed"), "no_listing")
            .when(isnull("shown"), "no_vehicle")
            .when(~col("shown"), "not_on_storefront")
        )
        classified = products.join(part_flags, PART_KEY, "left").select(
            *products.columns, gap_reason.alias("gap")
        )
        return classified.filter("gap IS NOT NULL")

    def _listings(self) -> DataFrame:
        return self.mpn_product.selectExpr(
            "id AS listing_id", "manufacturer_id", "sku AS mpn"
        )

    def _sourced_listings(self) -> DataFrame:
        return self._listings().join(
            aggregate_per_key(self.product_source, PART_KEY), PART_KEY, "left_semi"
        )

    def _fitments(self) -> DataFrame:
        fitments = self.product_vehicle.filter(
            "product_id IS NOT NULL AND vehicle_id IS NOT NULL"
        )
        return fitments.selectExpr("product_id AS listing_id", "vehicle_id")

    def _vehicles(self, storefront: str) -> DataFrame:
        vehicles = self.catalog_domain.filter(col("storefront") == storefront)
        return aggregate_per_key(
            vehicles.selectExpr("catalog_vehicle_id AS vehicle_id"), ["vehicle_id"]
        )

    def _storefront_vehicles(self) -> DataFrame:
        vehicles = self.catalog_domain.filter("storefront IS NOT NULL")
        return vehicles.selectExpr(
            "catalog_vehicle_id AS vehicle_id", "storefront"
        ).distinct()


def _mark_on_storefront(df: DataFrame) -> DataFrame:
    return df.withColumn("on_storefront", lit(True))
