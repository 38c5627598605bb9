"""Revenue by brand and vendor: rankings, period aggregates and cross-table reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lag,
    lower,
    sequence,
    struct,
    trim,
    trunc,
    unix_date,
    when,
)

from partpulse.functions.positions import index_of
from partpulse.functions.ratios import (
    MONEY_TOTAL,
    average_order_value,
    money_sum,
    rounded_ratio,
    zero_if_null,
)
from partpulse.operators.compare import compare_tables, pivot_by_side
from partpulse.operators.components import connected_groups, shared_key_edges
from partpulse.operators.entities import BRAND, VENDOR, Entity
from partpulse.operators.kpis import deduplicate_activity
from partpulse.operators.matching import find_fuzzy_matches
from partpulse.operators.ordering import with_row_number, top_n
from partpulse.operators.pairing import change_columns, with_pct_changes
from partpulse.operators.periods import explode_by_period
from partpulse.operators.sales import (
    NAME_KEY,
    best_sellers,
    resolve_ids,
    revenue_by_name,
    filter_sales_lines,
    explode_source_names,
)
from partpulse.operators.snapshots import for_sale
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.scratch import materialize_with_metric
from partpulse.sources.tables import InputTables


def get_recent_revenue(
    tables: InputTables,
    settings: Settings,
    entities: Sequence[Entity],
    order_type: str | None = None,
) -> DataFrame:
    """Return recent revenue per source name, used to rank the best sellers."""
    order_type = settings.catalog_alert_order_type if order_type is None else order_type
    sales_lines = filter_sales_lines(
        tables["revenue_lines"],
        settings.sales_since,
        settings.sales_through,
        order_type,
    )
    return revenue_by_name(sales_lines, entities)


def top_brands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 100 best-selling brand names of the last 30 days, with their ids."""
    return _get_best_sellers(InputTables(spark, data_dir), settings, BRAND).selectExpr(
        "revenue_rank",
        "entity_id AS manufacturer_id",
        "source_name AS brand",
        "gross_revenue",
    )


def top_vendors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 100 best-selling vendor names of the last 30 days, with their ids."""
    return _get_best_sellers(InputTables(spark, data_dir), settings, VENDOR).selectExpr(
        "revenue_rank",
        "entity_id AS vendor_id",
        "source_name AS vendor",
        "gross_revenue",
    )


def daily_top_brands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 20 brands as of each day with sales, flagging new entries to the list.

    Order lines are scanned once and aggregated by day. Each daily total is then exploded to the
    report dates whose trailing window includes it.
    """
    dated_lines = filter_sales_lines(
        InputTables(spark, data_dir)["revenue_lines"]
    ).filter("order_date IS NOT NULL")
    daily_revenue, report_days = materialize_with_metric(
        revenue_by_name(dated_lines, [BRAND], ["order_date"]),
        collect_set(unix_date("order_date")),
    )
    window_end_dates = sequence(
        "order_date", date_add("order_date", settings.sales_days)
    )
    trailing_revenue = (
        daily_revenue.withColumn("report_date", explode(window_end_dates))
        .groupBy("report_date", col("source_name").alias("brand"))
        .agg(money_sum("gross_revenue").alias("gross_revenue"))
    )
    sort_order = [desc_nulls_last("gross_revenue"), asc_nulls_last("brand")]
    rankings = top_n(
        trailing_revenue,
        settings.price_alert_top,
        sort_order,
        ["report_date"],
        "revenue_rank",
    )
    day_no = index_of(sorted(report_days), "unix_date(report_date)")
    last_ranked_day = lag("day_no").over(Window.partitionBy("brand").orderBy("day_no"))
    is_new_entry = ~last_ranked_day.eqNullSafe(col("day_no") - 1)
    return (
        rankings.withColumn("day_no", day_no)
        .filter("day_no >= 0")
        .select(
            "report_date",
            "revenue_rank",
            "brand",
            "gross_revenue",
            is_new_entry.alias("entered"),
        )
    )


def revenue_by_date_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate brand sales for today, the last 30 days, the month, the year and custom months."""
    date_ranges = settings.calendar.date_ranges(
        settings.sales_days, settings.custom_months
    )
    sales_lines = filter_sales_lines(InputTables(spark, data_dir)["revenue_lines"])
    return (
        explode_by_period(sales_lines, "order_date", date_ranges, "range_name")
        .groupBy("range_name", "brand")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            zero_if_null(money_sum("gross_revenue")).alias("gross_revenue"),
        )
        .withColumn("aov", average_order_value("gross_revenue", "order_count"))
    )


def brand_revenue_month_compare(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare brand revenue month over month, including brands with sales in only one month."""
    today = settings.calendar.today
    sales_lines = filter_sales_lines(
        InputTables(spark, data_dir)["revenue_lines"], through=today
    )
    monthly_revenue = sales_lines.groupBy(
        "brand", trunc("order_date", "month").alias("month")
    ).agg(money_sum("gross_revenue").alias("revenue"))
    stacked_df = monthly_revenue.selectExpr(
        "brand",
        "revenue",
        "stack(2, 'current', month, 'previous', add_months(month, 1)) AS (side, month_start)",
    ).filter(col("month_start") <= today)
    sides = ("current", "previous")
    keys = ("month_start", "brand")
    pivoted_df = pivot_by_side(
        stacked_df, "side", sides, keys, ["revenue"]
    ).withColumns(
        {f"{side}_revenue": col(f"{side}_revenue").cast(MONEY_TOTAL) for side in sides}
    )
    presence = (
        when(col("previous_rows") == 0, "current_only")
        .when(col("current_rows") == 0, "previous_only")
        .otherwise("both")
    )
    return with_pct_changes(pivoted_df, ["revenue"]).select(
        *keys, *change_columns("revenue"), presence.alias("presence")
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile agent-claimed revenue against booked revenue for each order."""
    tables = InputTables(spark, data_dir)
    sides = {
        "booked": filter_sales_lines(tables["revenue_lines"]),
        "claimed": deduplicate_activity(
            tables["agent_activity"], "order_id", "gross_revenue"
        ),
    }
    orders = compare_tables(sides, ["order_id"], ["gross_revenue"]).filter(
        "order_id IS NOT NULL"
    )
    return orders.selectExpr(
        "order_id",
        "booked_rows AS line_count",
        "claimed_rows AS claim_count",
        "booked_gross_revenue AS booked_revenue",
        "claimed_gross_revenue AS claimed_revenue",
        f"CAST(claimed_gross_revenue - booked_gross_revenue AS {MONEY_TOTAL}) AS revenue_gap",
        """CASE
            WHEN claimed_rows = 0 THEN 'books_only'
            WHEN booked_rows = 0 THEN 'claims_only'
            WHEN booked_gross_revenue = claimed_gross_revenue THEN 'equal'
            ELSE 'different'
        END AS outcome""",
    )


def brand_revenue_vs_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each brand's revenue over the last 30 days with the value of its stock on hand."""
    tables = InputTables(spark, data_dir)
    recent_revenue = get_recent_revenue(tables, settings, [BRAND])
    sales_df = resolve_ids(recent_revenue, tables["catalog_names"]).selectExpr(
        "entity_id AS manufacturer_id", "gross_revenue"
    )
    for_sale_df = for_sale(tables.live_catalog)
    stock_df = for_sale_df.select(
        "id", "manufacturer_id", "total_quantity", "today_price"
    ).distinct()
    in_stock = col("total_quantity") > 0
    revenue = col("gross_revenue")
    stock_value = when(in_stock, col("total_quantity") * col("today_price"))
    stock_to_sales = when(revenue > 0, rounded_ratio("stock_value", "gross_revenue"))
    return (
        sales_df.unionByName(stock_df, allowMissingColumns=True)
        .filter("manufacturer_id IS NOT NULL")
        .groupBy("manufacturer_id")
        .agg(
            zero_if_null(money_sum(revenue)).alias("gross_revenue"),
            count("id").alias("for_sale"),
            count_if(in_stock).alias("in_stock"),
            zero_if_null(money_sum(stock_value)).alias("stock_value"),
        )
        .withColumn("stock_to_sales", stock_to_sales.cast("double"))
    )


def unmapped_revenue_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Return source names that map to no id, with their revenue and the closest fuzzy match."""
    tables = InputTables(spark, data_dir)
    known_names = explode_source_names(tables["catalog_names"])
    revenue_df = revenue_by_name(filter_sales_lines(tables["revenue_lines"])).filter(
        "source_name IS NOT NULL"
    )
    unmapped_df = revenue_df.join(known_names, NAME_KEY, "left_anti")
    normalized_name = lower(trim("source_name"))
    matches = find_fuzzy_matches(
        unmapped_df.withColumn("text", normalized_name),
        known_names.select(
            "entity_kind", "entity_id", normalized_name.alias("known_text")
        ),
        ["entity_kind"],
        max_edits,
    )
    best_match = F.min(
        when(isnotnull("edit_distance"), struct("edit_distance", "entity_id"))
    )
    return matches.groupBy(*unmapped_df.columns).agg(
        best_match["entity_id"].alias("suggested_id"),
        best_match["edit_distance"].alias("edit_distance"),
    )


def vendor_family_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group vendors that share a source name into families and rank them by 30-day revenue."""
    tables = InputTables(spark, data_dir)
    vendors = tables["catalog_names"].filter(col("entity_kind") == VENDOR.kind)
    vendor_aliases = explode_source_names(vendors).selectExpr(
        "entity_id AS id", "source_name"
    )
    family_members = connected_groups(
        vendors.selectExpr("entity_id AS id"),
        shared_key_edges(vendor_aliases, ["source_name"]),
    )
    family_aliases = (
        vendor_aliases.join(family_members, "id")
        .select("group_id", "source_name")
        .distinct()
    )
    alias_revenue = family_aliases.join(
        get_recent_revenue(tables, settings, [VENDOR]), "source_name"
    )
    family_revenue = (
        alias_revenue.unionByName(
            family_members.select("group_id"), allowMissingColumns=True
        )
        .groupBy("group_id")
        .agg(zero_if_null(money_sum("gross_revenue")).alias("family_revenue"))
    )
    ranked_families = with_row_number(
        family_revenue, [desc("family_revenue"), "group_id"]
    )
    return family_members.join(ranked_families, "group_id").selectExpr(
        "id AS vendor_id",
        "group_id AS family_id",
        "group_size AS family_size",
        "family_revenue",
        "row_no AS family_rank",
    )


def _get_best_sellers(
    tables: InputTables, settings: Settings, entity: Entity
) -> DataFrame:
    revenue_df = get_recent_revenue(tables, settings, [entity])
    return best_sellers(revenue_df, tables["catalog_names"], settings.catalog_alert_top)
