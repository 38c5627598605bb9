"""Forward-fill gaps in the product feed so they neither cause false changes nor mask real ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    last,
    least,
    nullif,
    when,
)

from partpulse.sources.exports import VersionFolders
from partpulse.sources.schemas import SCHEMAS
from partpulse.sources.scratch import materialize, scratch_scope
from partpulse.sources.store import resolve_output_dir
from partpulse.sources.tables import InputTables

# SQL predicate that flags an invalid value for each column, in schema order.
FAULT_CONDITIONS = {
    "total_quantity": "total_quantity IS NULL",
    "today_cost": "coalesce(today_cost, 0) = 0",
    "today_price": "coalesce(today_price, 0) = 0",
}

_QUARANTINED_SCHEMA = {**SCHEMAS["product_versions"], "faulty_columns": "array<string>"}
_REPAIRED_SCHEMA = {**_QUARANTINED_SCHEMA, "oldest_source_version": "bigint"}


def catalog_repair_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new product versions, forward-fill invalid values and return the repaired table.

    An invalid value is replaced with the product's last valid value, or null if there is none.
    Alerts can read ``catalog_repair_load/product_versions.parquet`` in place of their input table.
    Invalid rows are also quarantined unmodified in ``catalog_repair_load/quarantine.parquet``.
    """
    tables = InputTables(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/catalog_repair_load"
    repaired_table = VersionFolders(
        spark, f"{job_dir}/product_versions.parquet", _REPAIRED_SCHEMA
    )
    if missing_versions := sorted(
        {*tables.product_version_numbers} - {*repaired_table.versions()}
    ):
        invalid_columns = array(
            *(
                when(expr(condition), name)
                for name, condition in FAULT_CONDITIONS.items()
            )
        )
        new_df = tables["product_versions"].filter(
            col("version_no").isin(missing_versions)
        )
        new_df = new_df.withColumn("faulty_columns", array_compact(invalid_columns))
        with scratch_scope(spark):
            invalid_df = materialize(
                new_df.filter("size(faulty_columns) > 0").distinct()
            )
            VersionFolders(
                spark, f"{job_dir}/quarantine.parquet", _QUARANTINED_SCHEMA
            ).add(invalid_df)
            filled_df = _fill_from_history(
                invalid_df, new_df.union(repaired_table.read().select(*new_df.columns))
            )
            valid_df = new_df.filter("size(faulty_columns) = 0").distinct()
            repaired_table.add(
                valid_df.unionByName(filled_df, allowMissingColumns=True)
            )
    return repaired_table.read()


def _fill_from_history(invalid_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Forward-fill the invalid rows. Only the history of affected products is sorted."""
    affected_history_df = history_df.join(
        invalid_df.select("id").distinct(), "id", "left_semi"
    )
    valid_value_exprs = (
        f"if(array_contains(faulty_columns, '{c}'), NULL, struct(version_no, {c} AS value)) AS {c}"
        for c in FAULT_CONDITIONS
    )
    window = Window.partitionBy("id").orderBy("version_no")
    last_valid_columns = (
        last(name, ignorenulls=True).over(window).alias(name)
        for name in FAULT_CONDITIONS
    )
    join_keys = ["id", "version_no"]
    last_valid_df = (
        affected_history_df.selectExpr(*join_keys, *valid_value_exprs)
        .distinct()
        .select(*join_keys, *last_valid_columns)
    )
    joined_df = invalid_df.drop(*FAULT_CONDITIONS).join(last_valid_df, join_keys)
    oldest_source_version = least(
        *(nullif(f"{name}.version_no", "version_no") for name in FAULT_CONDITIONS)
    )
    filled_values = {name: col(f"{name}.value") for name in FAULT_CONDITIONS}
    return joined_df.withColumns(
        {"oldest_source_version": oldest_source_version, **filled_values}
    )
