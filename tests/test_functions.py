import random
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from partpulse import Settings
from partpulse.functions import ratios, text, times
from partpulse.functions.calendar import BusinessCalendar, Span, month_span
from tests.support import collect, frame, round_half_up


def evaluate_expressions(spark, values, *expressions):
    """Evaluate the expressions over a SQL VALUES list with columns `a` and `b`."""
    return collect(
        spark.sql(f"SELECT * FROM VALUES {values} AS t(a, b)").select(*expressions)
    )


def test_pct_change_rounds_half_away_from_zero_and_is_zero_when_undefined(spark):
    cases = {
        "(100, 100)": 0,
        "(105, 100)": 5,
        "(0, 100)": -100,
        "(7, 0)": 0,
        "(7, NULL)": 0,
        "(NULL, 7)": 0,
        "(100001, 100000)": 0,
        "(33, 32)": 3.13,
        "(31, 32)": -3.13,
        "(-5, -10)": -50,
        "(9223372036854775807, -9223372036854775807)": -200,
    }
    changes = evaluate_expressions(spark, ", ".join(cases), ratios.pct_change("a", "b"))
    assert changes == [(expected,) for expected in cases.values()]


def test_pct_change_of_doubles_ignores_floating_point_error(spark):
    values = "(0.1D + 0.2D, 0.3D), (1.00005D, 1D)"
    assert evaluate_expressions(spark, values, ratios.pct_change("a", "b")) == [
        (0,),
        (0.01,),
    ]


def test_undefined_share_is_null_but_undefined_kpis_are_zero(spark):
    metrics = (
        f("a", "b")
        for f in (ratios.share, ratios.conversion, ratios.average_order_value)
    )
    assert evaluate_expressions(spark, "(23, 160), (1, 0), (NULL, 2)", *metrics) == [
        (14.38, 14.38, Decimal("0.14")),
        (None, 0, 0),
        (None, 0, 0),
    ]


CENTS = st.integers(-(10**22), 10**22)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(CENTS, CENTS.filter(bool)), min_size=30, max_size=100))
@example([(49_999_999_999, 10**13), (50_000_000_000, 10**13), (-1, 200)])
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    amounts = [[Decimal(f"{cents}e-2") for cents in column] for column in zip(*pairs)]
    table = pa.table(
        [pa.array(column, pa.decimal128(28, 2)) for column in amounts], names=["a", "b"]
    )
    actual = collect(
        spark.createDataFrame(table).select(ratios.rounded_ratio("a", "b"))
    )
    assert actual == [(round_half_up(Fraction(a, b)),) for a, b in pairs]


def test_pct_change_is_exact_at_and_near_rounding_ties(spark):
    rng = random.Random(0)
    pairs = []
    for _ in range(5_000):
        unit = rng.randint(1, 10 ** rng.randint(0, 9)) * rng.choice([1, 1, -1])
        tie = unit * (20_001 + 2 * rng.randint(-10_000, 10 ** rng.randint(0, 7)))
        pairs += [(tie + cents, 20_000 * unit) for cents in (-1, 0, 1)]
        pairs.append((rng.randint(0, 99_999), rng.randint(1, 99_999)))
    amounts = [(Decimal(f"{a}e-2"), Decimal(f"{b}e-2")) for a, b in pairs]
    df = frame(spark, amounts, a=ratios.MONEY, b=ratios.MONEY)
    actual = [repr(pct) for (pct,) in df.select(ratios.pct_change("a", "b")).collect()]
    assert actual == [
        repr(float(round_half_up(Fraction(100 * (a - b), b)))) for a, b in pairs
    ]


def test_pct_text_formats_percentages(spark):
    values = "(12.5D, 0), (-0.001D, 0), (12345678.9D, 0), (3.13D, 0), (NULL, 0)"
    assert evaluate_expressions(
        spark, values, text.pct_text("a"), text.pct_text("a", fixed=False)
    ) == [
        ("12.50%", "12.5%"),
        ("0.00%", "0.0%"),
        ("12345678.90%", "12345678.9%"),
        ("3.13%", "3.13%"),
        ("", ""),
    ]


def test_colours_parse_percent_strings_and_return_null_for_invalid_input(spark):
    values = "('5.0%', 'Yes'), ('4.99%', 'No'), ('n/a', NULL)"
    colours = evaluate_expressions(
        spark, values, text.share_colour("a", 5), text.flag_colour("b")
    )
    assert colours == [("red", "green"), (None, None), (None, None)]


def test_only_markup_characters_are_escaped(spark):
    escaped = evaluate_expressions(
        spark, """('<b>&lt; "é"', 0)""", text.escape_html(col("a"))
    )
    assert escaped == [('&lt;b&gt;&amp;lt; "é"',)]


def test_time_expressions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps = ("2026-03-17 03:59:59.9", "2026-03-17 23:30:00", "1970-01-01 00:00:02")
    values = ", ".join(f"(TIMESTAMP '{ts}Z', 0)" for ts in timestamps) + ", (NULL, 0)"
    columns = (
        times.hour_floor("a"),
        times.local_date("a", "Etc/GMT+4"),
        text.promo_text("a"),
    )
    assert evaluate_expressions(spark, values, *columns) == [
        (datetime(2026, 3, 17, 3), date(2026, 3, 16), "2026-03-17"),
        (datetime(2026, 3, 17, 23), date(2026, 3, 17), "2026-03-17"),
        (datetime(1970, 1, 1), date(1969, 12, 31), "-"),
        (None, None, "-"),
    ]


def test_business_day_starts_at_local_midnight():
    calendar = BusinessCalendar(
        datetime(2026, 1, 1, 3, 59, 59, tzinfo=UTC), "Etc/GMT+4"
    )
    assert (calendar.today, calendar.run_id) == (date(2025, 12, 31), "20260101T035959Z")
    assert calendar.stamp == "12-31-2025 23:59:59"
    assert calendar.on_the_hour().stamp == "12-31-2025 23:00:00"
    assert calendar.report_periods()["year"] == Span(
        datetime(2025, 1, 1, 4, tzinfo=UTC), datetime(2025, 12, 31, 4, tzinfo=UTC)
    )


def test_month_to_date_is_empty_on_first_day_unless_today_is_included():
    calendar = BusinessCalendar(datetime(2026, 3, 1, 12, 10, tzinfo=UTC), "Etc/GMT+4")
    month = calendar.report_periods()["month"]
    assert month.start == month.end
    with_today = replace(calendar, include_today=True)
    assert with_today.report_periods()["month"] == calendar.report_periods()["day"]


def test_month_span_handles_year_boundary():
    span = month_span(date(2025, 11, 20), date(2025, 12, 5))
    assert span == Span(date(2025, 11, 1), date(2026, 1, 1))


def test_run_time_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Settings(run_time=datetime(2026, 3, 17))
