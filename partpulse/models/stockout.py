"""Predict which in-stock products will be out of stock at the next load."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, posexplode, when

from partpulse.functions.positions import number_at, index_of
from partpulse.operators.history import (
    explode_runs_to_versions,
    build_version_runs,
    with_adjacent_values,
)
from partpulse.operators.periods import build_label_grid
from partpulse.operators.snapshots import list_versions
from partpulse.plans.commits import filter_load_commits
from partpulse.sources.scratch import materialize
from partpulse.sources.tables import InputTables

# Product features available at load time. Stock is binned on a log scale, so there are only a few
# hundred feature combinations regardless of the number of products.
_FEATURES = {
    "scarcity": "pow(2, -round(4 * log2(total_quantity)) / 4)",
    "root_scarcity": "pow(2, -round(4 * log2(total_quantity)) / 8)",
    "is_selling": "if(version_no = from_version AND total_quantity < before.total_quantity, 1, 0)",
}

# Pseudocount added to both classes of every feature combination. It keeps the fit conservative on
# small or single-class training sets and has a negligible effect on large ones.
_PRIOR_COUNT = 0.01


def stockout_risk_model(
    spark: SparkSession, data_dir: str, scored_loads: int = 5
) -> DataFrame:
    """Return the stockout risk and actual outcome for in-stock products in the latest loads.

    The model is a logistic regression. To avoid data leakage, it is trained only on outcomes known
    at the first scored load, so no score depends on a later version than its own.
    """
    tables = InputTables(spark, data_dir)
    load_commits = filter_load_commits(tables["table_commits"], "product")
    load_versions = list_versions(
        load_commits.filter(col("version_no").isin(tables.product_version_numbers))
    )
    stock_cols = ["total_quantity"]
    stock_runs = materialize(
        with_adjacent_values(
            build_version_runs(tables["product_versions"], load_versions, stock_cols),
            stock_cols,
        )
    )
    split_index = max(len(load_versions) - scored_loads, 0)
    risk = fit_risk(
        _build_examples(stock_runs, load_versions[: split_index + 1])
    ).alias("risk")
    return _build_examples(stock_runs, load_versions[split_index:]).select(
        "id", "version_no", "ran_out", risk
    )


def fit_risk(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features.

    Examples with identical features are aggregated into weighted rows. This gives the same model,
    and each solver iteration scans the counts instead of the full training set.
    """
    placeholder_df = build_label_grid(
        examples.sparkSession, **dict.fromkeys(_FEATURES, [0.0])
    )
    padded_df = examples.unionByName(placeholder_df, allowMissingColumns=True)
    weights_sql = ", ".join(
        f"count_if(ran_out = {label}) + {_PRIOR_COUNT}D" for label in (False, True)
    )
    outcomes = padded_df.groupBy(*_FEATURES).agg(
        expr(f"array({weights_sql}) AS outcomes")
    )
    counts = outcomes.select(*_FEATURES, posexplode("outcomes").alias("label", "count"))
    # Sort the few hundred rows in a single partition so the coefficients are deterministic.
    sorted_counts = (
        materialize(counts).coalesce(1).sortWithinPartitions(*counts.columns)
    )
    training_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(sorted_counts)
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(training_df)
    terms = (
        col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_examples(stock_runs: DataFrame, load_versions: Sequence[int]) -> DataFrame:
    """Build a labelled example per in-stock product and load, if its next quantity is known."""
    next_load = number_at(load_versions, index_of(load_versions, "version_no") + 1)
    ran_out = when(next_load == col("to_version"), col("after.total_quantity") == 0)
    return (
        explode_runs_to_versions(
            stock_runs.filter("total_quantity > 0"), load_versions[:-1]
        )
        .withColumn("ran_out", ran_out.otherwise(False))
        .filter("ran_out IS NOT NULL")
        .withColumns(
            {name: expr(feature_sql) for name, feature_sql in _FEATURES.items()}
        )
    )
