"""Check the operators optimized for scale against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from statistics import mean, variance

import pytest
from pyspark.sql.functions import desc

from partpulse.operators import joins
from partpulse.operators.components import connected_groups, shared_key_edges
from partpulse.operators.history import build_version_runs
from partpulse.operators.matching import find_fuzzy_matches
from partpulse.operators.ordering import with_row_number
from partpulse.operators.outliers import compute_clipped_means
from partpulse.operators.pairing import (
    ALL_MEASURES,
    MEASURE_COLUMNS,
    PAIRING_KEY,
    ShippingRates,
    select_comparison_columns,
    distinct_pairs,
    pair_rows,
    with_pct_changes,
)
from partpulse.operators.snapshots import at_version, get_zone_rates
from partpulse.sources.tables import InputTables
from partpulse.streaming.alerts import PendingComparisons
from tests.support import to_multiset, collect, frame, round_half_up


def test_deduplicated_and_salted_pairs_match_plain_join(
    spark, awkward_dir, monkeypatch
):
    tables = InputTables(spark, awkward_dir)
    products = tables["product_versions"]
    rates = get_zone_rates(tables["shipping_versions"], 1)
    snapshots = at_version(products, 18), at_version(products, 12)
    shipping_rates = ShippingRates(at_version(rates, 5), at_version(rates, 3))
    current, previous = (
        snapshot_df.join(rates_df, ["id", "today_vendor_id"], "left")
        .fillna(0, ["shipping_cost", "shipping_price"])
        .withColumnsRenamed(
            {column: f"{side}_{m}" for m, column in MEASURE_COLUMNS.items()}
        )
        for side, snapshot_df, rates_df in zip(
            ("current", "previous"), snapshots, shipping_rates
        )
    )
    previous = previous.select(*PAIRING_KEY, *(f"previous_{m}" for m in ALL_MEASURES))
    monkeypatch.setattr(joins, "PAIRS_PER_PIECE", 2)
    actual_df = pair_rows(*snapshots, ALL_MEASURES, rates=shipping_rates)
    expected_df = with_pct_changes(
        current.join(previous, [*PAIRING_KEY]), ALL_MEASURES
    ).select(actual_df.columns)
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())
    distinct_df = distinct_pairs(*snapshots, ALL_MEASURES, rates=shipping_rates)
    expected_counts = [
        (*row, copies) for row, copies in to_multiset(expected_df.collect()).items()
    ]
    assert to_multiset(
        distinct_df.select(*expected_df.columns, "copies").collect()
    ) == to_multiset(expected_counts)
    assert max(row[-1] for row in expected_counts) > 4


def test_batched_comparisons_match_per_version_comparisons(
    spark, awkward_dir, monkeypatch
):
    tables = InputTables(spark, awkward_dir)
    products = select_comparison_columns(tables["product_versions"])
    rates = get_zone_rates(tables["shipping_versions"], 1)
    version_columns = ["version_no", "baseline", "rates", "old_rates"]
    latest, *older = reversed(tables.product_version_numbers)
    comparisons = [
        (latest, older[0], 5, 3),
        (older[0], older[1], 3, 3),
        (older[1], older[-1], 3, -1),
    ]
    merges = frame(spark, comparisons, **dict.fromkeys(version_columns, "bigint"))
    pending = PendingComparisons(merges, merges.collect())
    build_pairs = partial(distinct_pairs, measures=ALL_MEASURES, per_product=False)
    per_version_df = build_pairs(
        *(pending.snapshots(products, column) for column in version_columns[:2]),
        rates=ShippingRates(
            *(pending.snapshots(rates, column) for column in version_columns[2:])
        ),
        by=["version_no"],
    )
    monkeypatch.setattr(joins, "PAIRS_PER_PIECE", 2)
    batched_rates = ShippingRates(*pending.folded(rates, version_columns[2:]))
    batched_df = build_pairs(
        *pending.folded(products, version_columns[:2]),
        rates=batched_rates,
        by=["block"],
    )
    expected = per_version_df.collect()
    assert to_multiset(
        pending.by_merge(batched_df).select(per_version_df.columns).collect()
    ) == to_multiset(expected)
    assert max(row.copies for row in expected) > 1


@pytest.mark.parametrize(
    ("within", "numbers"), [((), [3, 1, 4, 2]), (("team",), [2, 1, 2, 1])]
)
def test_row_numbers_follow_sort_order_and_group_null_keys(spark, within, numbers):
    rows = [(1, 7, 5), (2, 7, 9), (3, None, None), (4, None, 9)]
    scores = frame(spark, rows, id="int", team="int", score="int")
    numbered_df = with_row_number(scores, [desc("score"), "id"], within).orderBy("id")
    assert [row.row_no for row in numbered_df.collect()] == numbers


@pytest.mark.parametrize("version_count", [0, 1, 62, 63, 130])
def test_version_runs_match_sequential_scan(spark, version_count):
    rng = random.Random(version_count)
    versions = sorted(rng.sample(range(-5, 10**12), version_count))
    rows, expected = [(0, -99, 1)], []
    for id_, change_probability in enumerate([0, 0, 0, 0.02, 0.05, 0.3, 1] * 3):
        state, timeline = rng.choice([None, 1]), []
        for version, next_version in pairwise([*versions, None]):
            state = (
                rng.choice(["absent", None, 1, 2])
                if rng.random() < change_probability
                else state
            )
            timeline.append((state, version, next_version))
        for state, steps in groupby(timeline, key=lambda step: step[0]):
            if state != "absent":
                run = list(steps)
                expected.append((id_, run[0][1], run[-1][2], state))
                rows += [(id_, version, state) for _, version, _ in run] * 2
    products = frame(spark, rows, id="bigint", version_no="bigint", state="int")
    assert to_multiset(
        build_version_runs(products, versions, ["state"]).collect()
    ) == to_multiset(expected)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-1_000, 1_000), 700)
    chain_ids = ids[:200]
    hot_key_ids = ids[200:450]
    other_ids = ids[450:]
    members = [
        (id_, f"link {n}") for n, edge in enumerate(pairwise(chain_ids)) for id_ in edge
    ]
    members += [(id_, "crowd") for id_ in hot_key_ids] * 2
    members += [
        (rng.choice(other_ids), rng.choice([None, f"key {n % 120}"]))
        for n in range(500)
    ]

    components = {id_: {id_} for id_ in ids}
    for key in {key for _, key in members if key}:
        merged = set().union(
            *(components[id_] for id_, member_key in members if member_key == key)
        )
        components |= dict.fromkeys(merged, merged)
    edges = shared_key_edges(frame(spark, members, id="bigint", key="string"), ["key"])
    actual_df = connected_groups(frame(spark, zip(ids), id="bigint"), edges)
    assert to_multiset(actual_df.collect()) == to_multiset(
        (id_, min(c), len(c)) for id_, c in components.items()
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_matching_finds_all_names_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    texts, known_texts = (
        {"".join(rng.choices("aöé🔧", k=rng.randrange(9))) for _ in range(300)}
        for _ in range(2)
    )
    distances = {(a, b, edit_distance(a, b)) for a in texts for b in known_texts}
    candidates = find_fuzzy_matches(
        frame(spark, zip(texts), text="string"),
        frame(spark, zip(known_texts), known_text="string"),
        by=[],
        max_edits=max_edits,
    )
    actual = set(collect(candidates.select("text", "known_text", "edit_distance")))
    assert {row[0] for row in actual} == texts
    expected_matches = {row for row in distances if row[2] <= max_edits}
    assert {row for row in actual if row[2] is not None} == expected_matches


def reference_clipped_mean(values):
    inliers, clip_rounds = values, 0
    while len(inliers) > 1:
        current_mean, max_squared_deviation = mean(inliers), 9 * variance(inliers)
        remaining = [
            value
            for value in inliers
            if (value - current_mean) ** 2 <= max_squared_deviation
        ]
        if remaining == inliers:
            break
        inliers, clip_rounds = remaining, clip_rounds + 1
    raw_mean, clipped_mean = (
        float(round_half_up(mean(group))) for group in (values, inliers)
    )
    return len(values), len(inliers), clip_rounds, raw_mean, clipped_mean


@pytest.mark.parametrize("values_per_end", [3, 10_000])
def test_clipped_means_match_reference_implementation(spark, values_per_end):
    rng = random.Random(0)
    three_sigma_boundary = [-100, 100] + [0] * 17
    samples_in_hundredths = [[5], [7, 7], three_sigma_boundary, [-100, 100] + [0] * 18]
    samples_in_hundredths.append([1] * 30 + [10**power for power in range(2, 15, 2)])
    samples_in_hundredths += [
        [int(rng.gauss(0, 99) / rng.random()) for _ in range(60)] for _ in range(8)
    ]
    rows = [
        (key, Decimal(value) / 100, copies)
        for key, values in enumerate(samples_in_hundredths)
        for value, copies in Counter(values).items()
    ]
    values_df = frame(
        spark, rows, brand="bigint", value="decimal(18,2)", copies="bigint"
    )
    actual_df = compute_clipped_means(values_df, "brand", values_per_end=values_per_end)
    assert sorted(collect(actual_df)) == [
        (key, *reference_clipped_mean([Fraction(value, 100) for value in values]))
        for key, values in enumerate(samples_in_hundredths)
    ]
