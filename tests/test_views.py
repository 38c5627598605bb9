"""Check that alert views reuse intermediate results and still match their full reports."""

from concurrent.futures import ThreadPoolExecutor

from partpulse.operators import joins
from partpulse.plans.views import VIEWS, alert_views_for_sql
from tests.support import assert_matches_statement, collect
from tests.tiny_catalog import write_catalog


def test_views_are_complete_with_nulls_duplicates_and_hot_keys(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "PAIRS_PER_PIECE", 4)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    session = spark.newSession()
    results = {"alert_views_for_sql": alert_views_for_sql(session, awkward_dir)}
    results |= {view.__name__: session.table(view.__name__) for view in VIEWS}
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: assert_matches_statement(results[name], name, awkward_dir),
                results,
            )
        )


def test_view_query_does_not_rescan_rate_or_storefront_tables(spark, tmp_path):
    result_df = alert_views_for_sql(spark.newSession(), write_catalog(tmp_path))
    assert collect(result_df) == []
    scanned_tables = {
        file.split("/")[-2].removesuffix(".parquet") for file in result_df.inputFiles()
    }
    assert "catalog_names" in scanned_tables
    assert not scanned_tables & {"shipping_versions", "product_vehicle", "mpn_product"}
