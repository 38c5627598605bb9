import re

import pyarrow.parquet as pq
import pytest
from partpulse.functions.calendar import HOUR
from partpulse.jobs.catch_up import RUN_TOTALS, contact_center_catch_up
from partpulse.operators.kpis import filter_by_team
from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.store import Store
from tests.awkward_tables import NOW
from tests.support import (
    assert_matches_statement,
    collect,
    stopped_at,
    write_tables,
)


def make_contact(id_, team_no, order_count, interactions):
    return {
        "activity_id": id_,
        "ts": NOW - HOUR,
        "received_ts": NOW - HOUR,
        "sales_region": "US",
        "agent_no": id_,
        "team_no": team_no,
        "order_count": order_count,
        "interactions": interactions,
    }


def write_activity(data_dir, *contacts):
    return write_tables(data_dir, {"agent_activity": contacts})


def test_filter_by_team_is_noop_without_team_column(spark):
    df = spark.range(3)
    assert collect(filter_by_team(df.toDF("team_no"), 2)) == [(2,)]
    assert filter_by_team(df, 2).count() == 3


def test_catch_up_preserves_completed_runs_and_backfills_missing_runs(
    spark, awkward_dir, output_dir
):
    with stopped_at(HadoopFileSystem, "publish", call=2):
        contact_center_catch_up(spark, awkward_dir, output_dir, runs_per_step=5)
    contact_center_catch_up(
        spark, awkward_dir, output_dir, first_run=NOW - 2 * HOUR, last_run=NOW - HOUR
    )
    completed_paths = Store(spark, output_dir, "contact_center_catch_up").paths(
        RUN_TOTALS
    )
    assert len(completed_paths) == 7

    totals_df = contact_center_catch_up(spark, awkward_dir, output_dir)
    assert_matches_statement(totals_df, "contact_center_catch_up", awkward_dir)
    final_paths = Store(spark, output_dir, "contact_center_catch_up").paths(RUN_TOTALS)
    assert set(completed_paths) < set(final_paths)
