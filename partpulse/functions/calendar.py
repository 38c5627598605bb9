"""Reporting periods derived from a run time."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class Span:
    """A half-open interval ``[start, end)`` of timestamps or dates."""

    start: datetime | date | Column
    end: datetime | date | Column

    def contains(self, column: str) -> Column:
        value = col(column)
        return (value >= lit(self.start)) & (value < lit(self.end))

    def shifted(self, offset: timedelta) -> "Span":
        return Span(self.start + offset, self.end + offset)


@dataclass(frozen=True)
class BusinessCalendar:
    """Dates and reporting periods for a run time in the business time zone."""

    run_time: datetime
    zone: str
    include_today: bool = False

    @property
    def local_time(self) -> datetime:
        return self.run_time.astimezone(ZoneInfo(self.zone))

    @property
    def today(self) -> date:
        return self.local_time.date()

    @property
    def run_id(self) -> str:
        """The UTC run time as a sortable, path-safe string, e.g. ``20260317T183000Z``."""
        return self.run_time.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")

    @property
    def stamp(self) -> str:
        """The local run time formatted for email subjects and attachment names."""
        return self.local_time.strftime("%m-%d-%Y %H:%M:%S")

    def on_the_hour(self) -> "BusinessCalendar":
        """Return a calendar with the run time truncated to the local hour."""
        hour = self.local_time.replace(minute=0, second=0, microsecond=0)
        return BusinessCalendar(hour.astimezone(UTC), self.zone, self.include_today)

    def midnight(self, day: date) -> datetime:
        return datetime.combine(day, time(), ZoneInfo(self.zone))

    def report_periods(self) -> dict[str, Span]:
        """Return today up to the last full hour, plus month and year through yesterday or today."""
        hour = self.on_the_hour().local_time
        midnight = self.midnight(self.today)
        end = hour if self.include_today else midnight
        return {
            "day": Span(midnight, hour),
            "month": Span(self.midnight(self.today.replace(day=1)), end),
            "year": Span(self.midnight(self.today.replace(month=1, day=1)), end),
        }

    def time_ranges(self, days: int, months: tuple[date, date]) -> dict[str, Span]:
        """Return the report periods plus the last hour, trailing days and a custom month range."""
        hour = self.on_the_hour().run_time
        custom_range = month_span(*months)
        return {
            "last_hour": Span(hour - HOUR, hour),
            f"last_{days}_days": Span(self.midnight(self.today - days * DAY), hour),
            "custom_months": Span(
                self.midnight(custom_range.start), self.midnight(custom_range.end)
            ),
            **self.report_periods(),
        }

    def date_ranges(self, days: int, months: tuple[date, date]) -> dict[str, Span]:
        """Return date ranges ending today (inclusive), plus a custom month range."""
        today, tomorrow = self.today, self.today + DAY
        return {
            "today": Span(today, tomorrow),
            f"last_{days}_days": Span(today - days * DAY, tomorrow),
            "month_to_date": Span(today.replace(day=1), tomorrow),
            "year_to_date": Span(today.replace(month=1, day=1), tomorrow),
            "custom_months": month_span(*months),
        }


def month_span(first_month: date, last_month: date) -> Span:
    """Return the date range covering all of ``first_month`` through ``last_month``."""
    next_month_start = date(
        last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1
    )
    return Span(first_month.replace(day=1), next_month_start)


def week_start(day: date) -> date:
    return day - day.weekday() * DAY
