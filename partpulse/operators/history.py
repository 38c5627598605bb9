"""Track product changes across stored versions.

Most products do not change between versions, so the history is first run-length encoded. Window
functions then process a few runs per product instead of every version and duplicate row.
``versions`` is always the ascending list of stored version numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from partpulse.functions.positions import number_array, number_at, index_of
from partpulse.functions.ratios import pct_change
from partpulse.operators.pairing import (
    COST_AND_PRICE,
    MEASURE_COLUMNS,
    PRODUCT_MEASURES,
    STOCK_FLIP_CONDITIONS,
    with_pct_changes,
)
from partpulse.operators.snapshots import is_for_sale

_OWNER_COLUMNS = ("manufacturer_id", "today_vendor_id")
_AMOUNT_COLUMNS = {measure: MEASURE_COLUMNS[measure] for measure in COST_AND_PRICE}

# Number of versions per bitmask, chosen so that adding 1 to a full mask cannot overflow.
_MASK_BITS = 62


def build_version_runs(
    products: DataFrame, versions: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Return the maximal runs of consecutive versions in which a product's ``columns`` are equal.

    A run spans ``from_version`` (inclusive) to ``to_version`` (exclusive, null if the run includes
    the last version). One aggregation builds a bitmask of versions for each distinct product
    state, and each contiguous block of set bits is a run.
    """
    masks = (
        products.withColumn("_position", index_of(versions, "version_no"))
        .filter("_position >= 0")
        .groupBy(
            "id", *columns, expr(f"_position - _position % {_MASK_BITS} AS _offset")
        )
        .agg(expr(f"bit_or(shiftleft(1L, _position % {_MASK_BITS})) AS _mask"))
    )
    bit_positions = expr(f"explode(sequence(0, {min(len(versions), _MASK_BITS - 1)}))")
    run_starts = masks.withColumn("_bit", bit_positions).filter(
        "bit_get(_mask & ~(_mask << 1), _bit) = 1"
    )
    # Adding a block's lowest bit carries through the block and flips the bit above it as well.
    run_length_sql = "bit_count(_mask ^ (_mask + shiftleft(1L, _bit))) - 1"
    runs = run_starts.select(
        "id",
        number_at(versions, expr("_offset + _bit")).alias("from_version"),
        number_at(versions, expr(f"_offset + _bit + {run_length_sql}")).alias(
            "to_version"
        ),
        *columns,
    )
    return runs if len(versions) <= _MASK_BITS else merge_adjacent_runs(runs, columns)


def merge_adjacent_runs(product_runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge a product's adjacent runs that have the same values in ``columns``."""
    state = struct(*columns)
    flagged_runs = with_adjacent_values(product_runs, columns).withColumns(
        {
            "opens": ~state.eqNullSafe(col("before")),
            "closes": ~state.eqNullSafe(col("after")),
        }
    )
    start_version = F.max(when(col("opens"), col("from_version"))).over(
        _product_version_window("from_version")
    )
    merged_runs = flagged_runs.withColumn("from_version", start_version).filter(
        "closes"
    )
    return merged_runs.select("id", "from_version", "to_version", *columns)


def explode_runs_to_versions(
    product_runs: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Explode each run into one row per ``version_no`` in ``versions`` that it covers."""
    return product_runs.withColumn(
        "version_no", explode(number_array(versions))
    ).filter(
        "version_no >= from_version AND (to_version IS NULL OR version_no < to_version)"
    )


def with_adjacent_values(product_runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``before`` and ``after`` structs with ``columns`` from the versions adjacent to each run.

    A struct is null where there is no such version or the product is absent from it.
    """
    state = struct(*columns)
    window = _product_version_window("from_version")
    is_previous_adjacent = lag("to_version").over(window) == col("from_version")
    is_next_adjacent = lead("from_version").over(window) == col("to_version")
    return product_runs.withColumns(
        {
            "before": when(is_previous_adjacent, lag(state).over(window)),
            "after": when(is_next_adjacent, lead(state).over(window)),
        }
    )


def get_cost_and_price_changes(
    products: DataFrame, versions: Sequence[int], *extra_cols: str
) -> DataFrame:
    """Return the cost and price before and after each change between consecutive versions."""
    amount_cols = list(_AMOUNT_COLUMNS.values())
    runs = with_adjacent_values(
        build_version_runs(products, versions, [*extra_cols, *amount_cols]), amount_cols
    )
    changes = runs.filter("before IS NOT NULL").selectExpr(
        *extra_cols,
        *(
            f"{column} AS current_{measure}"
            for measure, column in _AMOUNT_COLUMNS.items()
        ),
        *(
            f"before.{column} AS previous_{measure}"
            for measure, column in _AMOUNT_COLUMNS.items()
        ),
    )
    return with_pct_changes(changes, COST_AND_PRICE)


def build_change_feed(
    products: DataFrame, versions: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive versions, comparing ``columns``.

    A run starts with an insert or an update, and ends with a delete if no run directly follows it.
    """
    events = with_adjacent_values(
        build_version_runs(products, versions, columns), columns
    ).selectExpr(
        "id",
        f"""stack(2,
            from_version, struct({", ".join(columns)}), before,
            if(after IS NULL, to_version, NULL), NULL, struct({", ".join(columns)})
        ) AS (version_no, now, before)""",
    )
    changed_cols_sql = ", ".join(
        f"if(now.{c} <=> before.{c}, NULL, '{c}')" for c in columns
    )
    previous_version = number_at(versions, index_of(versions, "version_no") - 1)
    return (
        events.withColumn("previous_version", previous_version)
        .filter("previous_version IS NOT NULL")
        .selectExpr(
            "version_no",
            "previous_version",
            "id",
            "CASE WHEN now IS NULL THEN 'delete' WHEN before IS NULL THEN 'insert'"
            " ELSE 'update' END AS change_type",
            f"if(change_type = 'update', array_compact(array({changed_cols_sql})), array())"
            " AS changed_columns",
            *(
                f"{state}.{MEASURE_COLUMNS[measure]} AS {prefix}_{measure}"
                for measure in PRODUCT_MEASURES
                for state, prefix in (("now", "current"), ("before", "previous"))
            ),
        )
    )


def find_reversals(
    products: DataFrame, versions: Sequence[int], threshold_pct: float
) -> DataFrame:
    """Find cost and price spikes or dips beyond ``threshold_pct`` that the next version reverts."""
    amount_cols = list(_AMOUNT_COLUMNS.values())
    runs = with_adjacent_values(
        build_version_runs(products, versions, [*_OWNER_COLUMNS, *amount_cols]),
        amount_cols,
    )
    run_length = index_of(versions, "to_version") - index_of(versions, "from_version")
    stack_args = ", ".join(
        f"'{metric}', if(before.{column} = after.{column}, after.{column}, NULL), {column}"
        for metric, column in _AMOUNT_COLUMNS.items()
    )
    change_pct = pct_change("odd_value", "usual_value").alias("jump_pct")
    return (
        runs.filter(run_length == 1)
        .selectExpr(
            "*",
            f"stack({len(_AMOUNT_COLUMNS)}, {stack_args}) AS (metric, usual_value, odd_value)",
        )
        .withColumnRenamed("from_version", "version_no")
        .select(
            "id",
            "version_no",
            "metric",
            *_OWNER_COLUMNS,
            "usual_value",
            "odd_value",
            change_pct,
        )
        .filter(F.abs("jump_pct") > threshold_pct)
    )


def find_stockout_spells(products: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Find runs of versions in which a product is for sale but out of stock, and how each ended.

    Uses gaps-and-islands, so only out-of-stock rows go through the window. Rows are consecutive
    exactly when their version index minus their per-product row number is constant.
    """
    for_sale_df = products.filter(is_for_sale())
    stockouts = (
        for_sale_df.filter("total_quantity = 0")
        .select("id", "version_no", *_OWNER_COLUMNS)
        .distinct()
        .withColumn("position", index_of(versions, "version_no"))
        .withColumn(
            "spell",
            col("position") - row_number().over(_product_version_window("version_no")),
        )
        .groupBy("id", "spell")
        .agg(
            F.min("version_no").alias("from_version"),
            number_at(versions, F.max("position") + 1).alias("to_version"),
            *(min_by(column, "version_no").alias(column) for column in _OWNER_COLUMNS),
            count("*").alias("version_count"),
        )
    )
    in_stock_df = (
        for_sale_df.filter("total_quantity > 0").select("id", "version_no").distinct()
    )
    restocks = in_stock_df.selectExpr(
        "id", "version_no AS to_version", "'restocked' AS ending"
    )
    end_reason = expr(
        "if(to_version IS NULL, 'open', coalesce(ending, 'other')) AS ending"
    )
    joined_df = stockouts.join(restocks, ["id", "to_version"], "left")
    return joined_df.select(
        "id", "from_version", "to_version", *_OWNER_COLUMNS, "version_count", end_reason
    )


def stock_steps(stock_levels: DataFrame) -> DataFrame:
    """Deduplicate stock levels and add each product's previous level, even across version gaps.

    ``flip`` is set on a stockout or restock, and ``is_latest`` flags the product's latest level.
    """
    window = _product_version_window("version_no")
    transitions = stock_levels.distinct().withColumns(
        {
            "previous_version": lag("version_no").over(window),
            "previous_quantity": lag("current_quantity").over(window),
            "is_latest": lead("version_no").over(window).isNull(),
        }
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{flip}'"
        for flip, condition in STOCK_FLIP_CONDITIONS.items()
    )
    return transitions.withColumn("flip", expr(f"CASE {when_clauses} END"))


def _product_version_window(version_col: str) -> WindowSpec:
    return Window.partitionBy("id").orderBy(version_col)
