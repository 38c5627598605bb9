from datetime import timedelta

import pytest

from partpulse.operators import baselines
from partpulse.operators.baselines import MERGE, ShortHistoryError
from partpulse.sources.schemas import SCHEMAS
from tests.awkward_tables import NOW
from tests.support import frame


def make_commit_log(spark, *histories):
    """Build a commit log with one source table per history (a tuple of commit ages in seconds)."""
    rows = [
        (str(ages), 100 - index, NOW - timedelta(seconds=age), MERGE)
        for ages in histories
        for index, age in enumerate(ages)
    ]
    return frame(spark, rows, **SCHEMAS["table_commits"])


def assert_baseline_ages(baselines_df, expected):
    latest_df = baselines_df.filter("version_no = 100").select(
        "source_table", "baseline_age_seconds"
    )
    assert dict(latest_df.collect()) == {
        str(ages): age for ages, age in expected.items()
    }


def test_lookback_selects_nearest_commit_and_advances_once_if_next_commit_is_close(
    spark,
):
    expected = {
        (0, 43_200, 86_400, 90_000): 86_400,
        (0, 85_501, 86_400): 85_501,
        (0, 85_500, 86_400): 86_400,
        (0, 85_200, 85_800, 86_400): 85_800,
        (0, 82_800, 90_000): 82_800,
        (0, 600): 0,
        (0,): None,
        tuple(range(0, 90_000, 1_000)): 19_000,
    }
    assert_baseline_ages(
        baselines.select_lookback_baselines(make_commit_log(spark, *expected), [24]),
        expected,
    )


def test_lookback_can_disallow_self_comparison(spark):
    expected = {(0, 600): 600, (0, 85_501, 86_400): 85_501}
    baselines_df = baselines.select_lookback_baselines(
        make_commit_log(spark, *expected), [24], allow_self=False
    )
    assert_baseline_ages(baselines_df, expected)


def test_debounce_skips_at_most_one_commit_within_an_hour(spark):
    expected = {
        (0, 3_600, 9_000): 3_600,
        (0, 3_599, 9_000): 9_000,
        (0, 3_599.1, 9_000): 3_600,
        (0, 60, 120, 9_000): 120,
        (0, 60): None,
        (0,): None,
    }
    assert_baseline_ages(
        baselines.select_debounced_baselines(make_commit_log(spark, *expected)),
        expected,
    )


def test_error_lists_tables_with_short_or_missing_history(spark):
    baselines_df = baselines.select_debounced_baselines(
        baselines.get_latest_commits(make_commit_log(spark, (0, 60)))
    )
    with pytest.raises(ShortHistoryError, match=r"\(0, 60\) and absent"):
        baselines.get_current_version_pairs(baselines_df, "(0, 60)", "absent")


def test_as_of_is_inclusive_and_breaks_ties_by_highest_version(spark):
    commits_df = make_commit_log(spark, (0, 10, 10, 20), (0,))
    as_of = NOW - timedelta(seconds=10)
    assert baselines.versions_as_of(commits_df, as_of, "(0, 10, 10, 20)", "(0,)") == [
        99,
        None,
    ]
