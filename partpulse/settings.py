"""The business parameters of a run."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from partpulse.functions.calendar import DAY, BusinessCalendar


@dataclass(frozen=True)
class Settings:
    """Parameters that, together with the input tables, determine a report's output.

    Reports never read the system clock, so the same settings and tables always give the same
    result.

    Attributes:
        run_time: The logical timestamp of the run. The default is a fixed example; scheduled runs
            pass their own.
        zone: The time zone for business-day boundaries and email timestamps.
        storefront: The storefront whose parts the alert summaries count.
        shipping_zone: The shipping zone whose rates the catalogue alert compares.
        lookback_hours: How far back the price alert looks for its baseline.
        settle_seconds: If another load follows the baseline load within this interval, the later
            load becomes the baseline.
        allow_self_baseline: Whether that replacement baseline may be the latest load itself.
        debounce_seconds: The catalogue alert skips a load that is repeated within this interval.
        rise_pct: The threshold, in percent, for a large cost or price change.
        share_pct: The share of a brand's or vendor's parts, in percent, that triggers an alert.
        price_alert_top: The number of best sellers the price alert tags.
        catalog_alert_top: The number of best sellers the catalogue alert tags.
        sales_days: The lookback window for best-seller rankings, in days before the run date.
        sales_through: The last order date included in those rankings. Unbounded by default.
        price_alert_order_type: The order type used to rank best sellers in the price alert.
        catalog_alert_order_type: The order type used to rank best sellers in the catalogue alert
            and the top-100 lists.
        custom_months: Any date in the first month and any date in the last month of the custom
            range.
        regions: The sales regions that receive a contact-centre report.
        include_today: Whether month-to-date and year-to-date periods extend to the last full hour
            instead of ending with yesterday.
        sheet_format: The file format for sheets in emailed reports, ``parquet`` or ``csv``.
    """

    run_time: datetime = datetime(2026, 3, 17, 18, 30, tzinfo=UTC)
    zone: str = "Etc/GMT+4"
    storefront: str = "cars.example"
    shipping_zone: int = 1
    lookback_hours: int = 24
    settle_seconds: int = 900
    allow_self_baseline: bool = True
    debounce_seconds: int = 3_600
    rise_pct: float = 5.0
    share_pct: float = 5.0
    price_alert_top: int = 20
    catalog_alert_top: int = 100
    sales_days: int = 30
    sales_through: date | None = None
    price_alert_order_type: str = "Sale"
    catalog_alert_order_type: str = "Sale"
    custom_months: tuple[date, date] = (date(2025, 11, 1), date(2026, 1, 1))
    regions: tuple[str, ...] = ("US", "EU", "UA")
    include_today: bool = False
    sheet_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @property
    def calendar(self) -> BusinessCalendar:
        return BusinessCalendar(self.run_time, self.zone, self.include_today)

    @property
    def sales_since(self) -> date:
        """The first order date included in the best-seller rankings."""
        return self.calendar.today - self.sales_days * DAY


DEFAULTS = Settings()
