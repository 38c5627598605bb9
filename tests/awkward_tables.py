"""Generate small random input tables dense with nulls, duplicates, ties and boundary values.

All names, addresses and markup here are synthetic test data.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from partpulse.operators.baselines import MERGE, REPLACE_OPERATION

NOW = datetime(2026, 3, 17, 18, tzinfo=UTC)

_BRANDS = range(1, 8)
_VENDORS = range(1, 7)
_PART_NUMBERS = [
    "A1",
    "a1",
    " A1 ",
    "",
    'B "2", LH',
    "C\\3",
    "D\n4",
    "E\r\n5",
    "<F&6>",
    "Ø7",
]
_PART_NUMBERS.append("G" * 3000)
_AMOUNTS = [
    Decimal(a)
    for a in ("0", "94", "95", "100", "104.99", "105", "105.01", "110", "1000")
]
_REVENUES = [
    Decimal(a) for a in ("0", "-10", "0.01", "10", "10", "33.33", "99999999.99")
]
_BRAND_NAMES = {1: "Axle", 2: "Axle", 3: "Bolt & <Nut>", 4: None, 5: "Ось 🔧", 6: "Cam"}
_VENDOR_SOURCE_NAMES = {
    1: ["V1", "V1", "ONE"],
    2: ["ONE", "TWO"],
    3: ["TWO", None],
    4: [],
    5: None,
}

# Maps each version to its commit operation and age in seconds.
_PRODUCT_COMMITS = {
    8: (MERGE, 400_000),
    9: (MERGE, 260_000),
    10: (MERGE, 174_000),
    11: (MERGE, 88_200),
    12: (MERGE, 87_600),
    14: ("UPDATE", 50_000),
    15: (MERGE, 39_600),
    16: (MERGE, 20_000),
    17: (MERGE, 3_000),
    18: (MERGE, 1_800),
}
_SHIPPING_COMMITS = {1: 300_000, 2: 200_000, 3: 100_000, 4: 39_600, 5: 1_800}
_PRODUCT_VERSIONS = [9, 10, 11, 12, 14, 15, 16, 17, 18, 19]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomSampler(seed)
    products = _generate_products(rng)
    part_keys = sorted(
        {(row["manufacturer_id"], row["mpn"]) for row in products}, key=repr
    )
    listings = [
        {"id": listing_id, "manufacturer_id": rng.pick([brand]), "sku": mpn}
        for listing_id, (brand, mpn) in enumerate(rng.repeat(rng.most(part_keys)))
    ]
    fitments = [
        {
            "product_id": rng.pick(range(len(listings) + 2)),
            "vehicle_id": rng.pick(range(9)),
        }
        for _ in range(3 * len(listings))
    ]
    storefronts = ["cars.example", "CARS.EXAMPLE", "cars.example ", "moto.example"]
    domains = [
        {"catalog_vehicle_id": v, "storefront": "cars.example"} for v in range(5)
    ] + [
        {"catalog_vehicle_id": rng.pick(range(8)), "storefront": rng.pick(storefronts)}
        for _ in range(12)
    ]
    tables_allowing_duplicates = {
        "product_versions": products,
        "shipping_versions": _generate_shipping(rng, products),
        "product_source": [
            {"manufacturer_id": b, "mpn": mpn} for b, mpn in rng.most(part_keys)
        ],
        "product_vehicle": fitments,
        "catalog_domain": domains,
        "promotions": _generate_promotions(rng),
        "revenue_lines": _revenue(rng),
        "agent_activity": _generate_activity(rng),
        "recipients": _generate_recipients(rng),
    }
    return {
        "table_commits": _generate_commits(rng),
        "catalog_names": _generate_catalog_names(),
        "mpn_product": listings,
        **{
            table: rng.repeat(rows)
            for table, rows in tables_allowing_duplicates.items()
        },
    }


class _RandomSampler(random.Random):
    def pick(self, values, nulls=0.06):
        return None if self.random() < nulls else self.choice(values)

    def most(self, rows):
        return [row for row in rows if self.random() < 0.9]

    def repeat(self, rows):
        return [row for row in rows for _ in range(self.choice([1, 1, 1, 1, 2, 3]))]


def _seconds_ago(seconds: float) -> datetime:
    return NOW - timedelta(seconds=seconds)


def _generate_commits(rng: _RandomSampler) -> list[dict]:
    commits = [
        ("product", version, op, age) for version, (op, age) in _PRODUCT_COMMITS.items()
    ]
    commits += [
        ("shipping", version, REPLACE_OPERATION, age)
        for version, age in _SHIPPING_COMMITS.items()
    ]
    gap_seconds = [0, 0.4, 899, 899.7, 900, 3_599, 3_599.6, 3_600, 43_200]
    for feed in range(25):
        age = 0
        for version in range(rng.choice([1, 2, 3, 8, 50]), 0, -1):
            commits.append(
                (
                    f"feed{feed}",
                    version,
                    rng.choice([MERGE] * 4 + [REPLACE_OPERATION, "merge"]),
                    age,
                )
            )
            age += rng.choice(gap_seconds)
    return [
        {
            "source_table": table,
            "version_no": version,
            "commit_op": op,
            "commit_ts": _seconds_ago(age),
        }
        for table, version, op, age in commits
    ]


def _generate_products(rng: _RandomSampler) -> list[dict]:
    # Maps each column to its candidate values and its probability of being resampled per version.
    column_specs = {
        "manufacturer_id": (_BRANDS, 0.002),
        "mpn": (_PART_NUMBERS, 0.01),
        "ptype_id": (range(3), 0.01),
        "ptype_group_id": (range(1, 4), 0.01),
        "original_vendor_id": ([1], 0.02),
        "original_price": (_AMOUNTS, 0.01),
        "original_cost": (_AMOUNTS, 0.01),
        "today_vendor_id": (_VENDORS, 0.02),
        "total_quantity": ([0, 0, 0, 1, 5, 32, 33, -2], 0.3),
        "today_cost": (_AMOUNTS, 0.3),
        "today_price": (_AMOUNTS, 0.3),
        "forsale": (["yes"] * 6 + ["no", "No", ""], 0.05),
    }
    rows = []
    for product_id in range(130):
        state = {name: rng.pick(values) for name, (values, _) in column_specs.items()}
        for version in rng.most(_PRODUCT_VERSIONS):
            for name, (values, resample_prob) in column_specs.items():
                if state["manufacturer_id"] != 6 and rng.random() < resample_prob:
                    state[name] = rng.pick(values)
            rows.append({"version_no": version, "id": product_id, **state})
    return rows


def _generate_shipping(rng: _RandomSampler, products: list[dict]) -> list[dict]:
    offers = {
        (p["id"], p["today_vendor_id"]) for p in products if p["manufacturer_id"] != 6
    }
    return [
        {
            "version_no": version,
            "product_id": rng.pick([product_id]),
            "vendor_id": vendor_id,
            "shipping_zone_id": rng.pick([1, 1, 2]),
            "shipping_price": rng.pick(_AMOUNTS[:3]),
            "shipping_cost": rng.pick(_AMOUNTS[:3]),
        }
        for version in (2, 3, 4, 5, 6)
        for product_id, vendor_id in rng.repeat(sorted(offers, key=repr))
    ]


def _generate_catalog_names() -> list[dict]:
    rows = [("brand", id_, name, None) for id_, name in _BRAND_NAMES.items()]
    rows += [
        ("vendor", id_, f"Vendor <{id_}>", names)
        for id_, names in _VENDOR_SOURCE_NAMES.items()
    ]
    rows += [("category", 1, "Brakes", None), ("category", 2, "", None)]
    return [
        dict(zip(("entity_kind", "entity_id", "entity_name", "source_names"), r))
        for r in rows
    ]


def _generate_promotions(rng: _RandomSampler) -> list[dict]:
    sentinel_ts = datetime(1970, 1, 1, 0, 0, 2, tzinfo=UTC)
    timestamps = [
        sentinel_ts,
        *map(_seconds_ago, (9e6, 87_601, 87_600, 87_599, 1_801, 1_800, -9e6)),
    ]
    return [
        {
            "product_id": rng.pick(range(140)),
            "start_date": rng.pick(timestamps),
            "end_date": rng.pick(timestamps),
        }
        for _ in range(120)
    ]


def _revenue(rng: _RandomSampler) -> list[dict]:
    boundary_dates = [
        date(2025, 9, 1),
        date(2025, 11, 1),
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]
    boundary_dates += [
        date(2026, 2, 15),
        date(2026, 3, 1),
        date(2026, 3, 18),
        date(2026, 4, 1),
    ]
    order_dates = [
        boundary - timedelta(days=offset)
        for boundary in boundary_dates
        for offset in (0, 1)
    ]
    brands = [*_BRAND_NAMES.values(), " AXLE", "Axel", "ось", ""]
    brands += [f"Other {n}" for n in range(30)]
    return [
        {
            "order_id": rng.pick(range(400)),
            "order_date": rng.pick(order_dates),
            "order_type": rng.pick(["Sale"] * 5 + ["sale", "Return"]),
            "brand": rng.pick(brands),
            "vendor": rng.pick(["V1", "v1", "ONE", "TWO", "TOW", "Vendor <4>", "X"]),
            "gross_revenue": rng.pick(_REVENUES, nulls=0.2),
        }
        for _ in range(700)
    ]


def _generate_activity(rng: _RandomSampler) -> list[dict]:
    days = [
        (2025, 11, 1),
        (2026, 1, 1),
        (2026, 2, 1),
        (2026, 2, 15),
        (2026, 3, 1),
        (2026, 3, 10),
    ]
    days += [(2026, 3, 16), (2026, 3, 17), (2026, 3, 17)]
    hours = [datetime(*day, hour, tzinfo=UTC) for day in days for hour in (4, 17, 18)]
    rows = []
    for activity_id in range(500):
        event_ts = rng.choice(hours) + timedelta(
            seconds=rng.choice([-0.000001, 0, 1_800])
        )
        delay = timedelta(seconds=rng.choice([-60, 0, 1, 7_200, 7_200.001, 200_000]))
        rows.append(
            {
                "activity_id": activity_id,
                "ts": rng.pick([event_ts]),
                "received_ts": event_ts + delay,
                "sales_region": rng.pick(["US", "US", "EU", "us"]),
                "agent_no": rng.pick([1, 2, 3], nulls=0.15),
                "agent_name": rng.pick(["Agent", "AGENT", "Ägent <temp>"]),
                "team_no": rng.pick([1, 2], nulls=0.15),
                "team_name": rng.pick(["Wheels & Tires", "", "🔧", "ｚ"]),
                "supervisor_name": rng.pick(["Lead", "Deputy"]),
                "order_id": rng.pick(range(300, 500), nulls=0.5),
                "order_count": rng.pick([0, 1, 2, -1], nulls=0.2),
                "gross_revenue": rng.pick(_REVENUES, nulls=0.4),
                "interactions": rng.pick([0, 1, 3, 32, -1], nulls=0.2),
            }
        )
    return rows


def _generate_recipients(rng: _RandomSampler) -> list[dict]:
    return [
        {
            "audience": rng.pick(["US", "us", "EU", "PRICING", "CATALOG"]),
            "email": rng.pick(["a@example.com", "B@example.com", "c@example.com"]),
            "recipient_type": rng.pick(["to", "TO", "Cc", "cc", "bcc", " to", "to\n"]),
            "activ": rng.pick(["Y", "Y", "Y", "y", "N"]),
        }
        for _ in range(70)
    ]
