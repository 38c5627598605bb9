"""Tests for holdout accuracy against simple baselines and for target leakage."""

import math
from datetime import UTC, datetime
from statistics import fmean

import pandas as pd
import pytest
from partpulse.models.conversion import expected_conversion_model
from partpulse.models.stockout import fit_risk, stockout_risk_model
from tests.awkward_tables import generate_edge_case_tables
from tests.support import collect, query_duckdb, write_tables

STOCKOUT_EXAMPLES_SQL = """
    WITH loads AS (
        SELECT version_no, lead(version_no) OVER (ORDER BY version_no) AS next_load
        FROM table_commits SEMI JOIN product_versions USING (version_no)
        WHERE source_table = 'product' AND commit_op = 'MERGE'
        ORDER BY version_no DESC LIMIT 5
    )
    SELECT DISTINCT a.id, a.version_no, b.total_quantity = 0, a.total_quantity
    FROM loads JOIN product_versions a USING (version_no)
    JOIN product_versions b ON b.id = a.id AND b.version_no = next_load
    WHERE a.total_quantity > 0 AND b.total_quantity IS NOT NULL
    ORDER BY ALL"""

SMOOTHED_AGENT_RATES_SQL = """
    WITH contacts AS (
        SELECT DISTINCT activity_id, agent_no, coalesce(order_count > 0, false) AS converted,
            ts < TIMESTAMPTZ '2026-03-01 04:00:00+00' AS training
        FROM agent_activity
    ), agents AS (
        SELECT agent_no, count(*) AS n, sum(converted::INT) AS c
        FROM contacts WHERE training GROUP BY ALL
    )
    SELECT activity_id, t.agent_no, converted,
        (coalesce(c, 0) + 20 * (SELECT sum(c) / sum(n) FROM agents)) / (coalesce(n, 0) + 20)
    FROM contacts t LEFT JOIN agents a ON a.agent_no IS NOT DISTINCT FROM t.agent_no
    WHERE NOT training ORDER BY activity_id"""

HOURLY_VOLUMES_SQL = """
    SELECT sales_region, date_trunc('hour', ts AT TIME ZONE 'UTC'), coalesce(sum(interactions), 0)
    FROM (SELECT DISTINCT * FROM agent_activity) GROUP BY ALL"""


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward"])
def data(request, data_root, awkward_dir):
    """Return an input directory and whether its dataset is large enough to measure accuracy."""
    if request.param == "awkward":
        return awkward_dir, False
    return str(data_root / request.param), True


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_stockout_model_auc_is_comparable_to_lowest_stock_baseline(spark, data):
    data_dir, is_large = data
    predictions = sorted(collect(stockout_risk_model(spark, data_dir)))
    _, examples = query_duckdb(data_dir, STOCKOUT_EXAMPLES_SQL)
    assert [row[:3] for row in predictions] == [row[:3] for row in examples]
    assert all(0 <= row[3] <= 1 for row in predictions)
    if is_large:
        labels = [row[2] for row in predictions]
        baseline_auc = area_under_roc(labels, [-row[3] for row in examples])
        assert (
            area_under_roc(labels, [row[3] for row in predictions])
            >= baseline_auc - 0.02
        )


def test_conversion_model_mse_is_comparable_to_smoothed_agent_rate_baseline(
    spark, data
):
    data_dir, is_large = data
    predictions = sorted(collect(expected_conversion_model(spark, data_dir)))
    _, rates = query_duckdb(data_dir, SMOOTHED_AGENT_RATES_SQL)
    assert [row[:3] for row in predictions] == [row[:3] for row in rates]
    assert all(0 <= row[3] <= 1 for row in predictions)
    if is_large:
        model_mse, baseline_mse = (
            fmean((r[3] - r[2]) ** 2 for r in rows) for rows in (predictions, rates)
        )
        assert model_mse <= 1.02 * baseline_mse


@pytest.mark.parametrize("examples", [0, 1, 3])
def test_fit_risk_handles_empty_and_small_training_sets(spark, examples):
    features = (
        "double(id % 2) AS scarcity",
        "scarcity AS root_scarcity",
        "0 AS is_selling",
    )
    risk = fit_risk(
        spark.range(2 * examples).selectExpr(*features, "id % 2 = 1 AS ran_out")
    )
    (high_stock_risk,), (low_stock_risk,) = (
        spark.range(2).selectExpr(*features).select(risk).collect()
    )
    assert (
        high_stock_risk < 0.5 < low_stock_risk
        if examples
        else high_stock_risk == low_stock_risk == 0.5
    )


def empty_later_stock(row):
    in_holdout = row["version_no"] > 12 and row["total_quantity"] is not None
    return {**row, "total_quantity": 0} if in_holdout else row


def sell_all_this_month(row):
    in_holdout = row["ts"] and row["ts"] >= datetime(2026, 3, 1, 4, tzinfo=UTC)
    return (
        {**row, "order_count": 1, "order_id": 1, "gross_revenue": None}
        if in_holdout
        else row
    )


def inflate_holdout_interactions(row):
    in_holdout = row["ts"] and row["ts"] >= datetime(2026, 3, 10, 4, tzinfo=UTC)
    return {**row, "interactions": 999} if in_holdout else row


@pytest.mark.parametrize(
    ("model", "table", "alter"),
    [
        (stockout_risk_model, "product_versions", empty_later_stock),
        (expected_conversion_model, "agent_activity", sell_all_this_month),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, table, alter
):
    tables = generate_edge_case_tables()
    altered_dir = write_tables(
        tmp_path, tables | {table: [alter(row) for row in tables[table]]}
    )
    original, altered = (
        {row[:2]: row[3] for row in collect(model(spark, data_dir))}
        for data_dir in (awkward_dir, altered_dir)
    )
    assert altered and altered == pytest.approx({key: original[key] for key in altered})
