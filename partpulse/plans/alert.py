"""Shared logic for the price alert and the catalogue alert."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    lit,
    replace,
    when,
)

from partpulse.functions.text import flag_colour, plain_text
from partpulse.operators import sales
from partpulse.operators.alerts import with_mean_changes
from partpulse.operators.digest import (
    ReportColumn,
    ReportSection,
    unpivot_to_cells,
    render_html_row,
)
from partpulse.operators.entities import (
    BRAND,
    BRAND_AND_VENDOR,
    CATEGORY,
    ENTITY_KEY,
    VENDOR,
    Entity,
    filter_by_cohort,
    select_entity_kind,
    with_entity_name,
    with_entity_name_columns,
)
from partpulse.operators.ordering import with_row_number
from partpulse.operators.pairing import ScopeFilter, SharedJoinInputs
from partpulse.plans.revenue import get_recent_revenue
from partpulse.session import run_concurrently
from partpulse.settings import Settings
from partpulse.sources.scratch import materialize
from partpulse.sources.tables import InputTables

# Replaced with "Brand" or "Vendor" in column headings.
_KIND_PLACEHOLDER = "{kind}"

PART_COLUMNS = (
    "manufacturer_id",
    "brand",
    "mpn",
    "ptype_id",
    "ptype_group_id",
    "category",
    "today_vendor_id",
    "vendor_name",
)


def make_storefront_filter(tables: InputTables, settings: Settings) -> ScopeFilter:
    return partial(tables.storefront_links.keep, storefront=settings.storefront)


class Alert(ABC):
    """Base class for the reports built from one snapshot comparison, for the given entity kinds.

    With ``reuse``, the pairs are materialized on first use so that multiple reports share one
    comparison. Otherwise they remain part of the requested report's query plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        entities: Sequence[Entity] = BRAND_AND_VENDOR,
        reuse: bool = False,
    ) -> None:
        self.tables = InputTables(spark, data_dir)
        self.settings = settings
        self.entities = entities
        self.shared: SharedJoinInputs | None = None
        self._reuse = reuse

    @property
    @abstractmethod
    def top_size(self) -> int:
        """Number of best sellers to flag in the reports."""

    @property
    @abstractmethod
    def order_type(self) -> str:
        """Type of the order lines used to rank best sellers."""

    @abstractmethod
    def compare(self, scope: ScopeFilter) -> DataFrame:
        """Return the distinct product pairs from the two snapshots."""

    @abstractmethod
    def add_up(self, pairs: DataFrame) -> DataFrame:
        """Aggregate the pairs into totals per entity."""

    @abstractmethod
    def summary(self) -> DataFrame:
        """Return the alerted entities with their labels and metrics."""

    @abstractmethod
    def is_listed(self) -> Column:
        """Return the predicate that selects pairs for the detail reports."""

    @abstractmethod
    def detail(self, entity: Entity) -> DataFrame:
        """Return the parts that contributed to the alert, in report order."""

    @abstractmethod
    def means(self, entity: Entity) -> DataFrame:
        """Return the mean changes per entity, in report order."""

    @abstractmethod
    def figure_cells(self) -> list[ReportColumn]:
        """Return the report column definitions for the summary metrics."""

    @property
    def top_flag(self) -> str:
        return f"top_{self.top_size}"

    @cached_property
    def pairs(self) -> DataFrame:
        """Product pairs, with amounts set to null unless ``is_listed`` is true.

        Unlisted pairs keep only the part, its changes and a count.
        """
        flag_storefront = partial(
            self.tables.storefront_links.mark, storefront=self.settings.storefront
        )
        pairs = self.compare(flag_storefront).withColumn("is_listed", self.is_listed())
        detail_columns = [
            c
            for c in pairs.columns
            if c.startswith(("current_", "previous_", "ptype_id"))
        ]
        masked = pairs.withColumns(
            {name: expr(f"if(is_listed, {name}, NULL)") for name in detail_columns}
        )
        return materialize(masked.drop("original_vendor_id")) if self._reuse else masked

    @cached_property
    def totals(self) -> DataFrame:
        return self.add_up(self.pairs)

    @cached_property
    def storefront_totals(self) -> DataFrame:
        """Totals for the summary. Without ``reuse``, only parts on the storefront are paired."""
        if self._reuse:
            return self.totals
        return self.add_up(
            self.compare(make_storefront_filter(self.tables, self.settings))
        )

    @cached_property
    def best_sellers(self) -> DataFrame:
        revenue = get_recent_revenue(
            self.tables, self.settings, self.entities, self.order_type
        )
        return sales.best_sellers(revenue, self.tables["catalog_names"], self.top_size)

    def prepare(self) -> None:
        """Materialize shared results before reports are requested from multiple threads."""
        tasks = (
            lambda: materialize(self.totals),
            lambda: materialize(self.best_sellers),
        )
        self.totals, self.best_sellers = run_concurrently(self.tables.spark, *tasks)

    def prepare_summaries(self, parts: DataFrame) -> None:
        """Materialize best sellers, ``shared`` join inputs and totals for the storefront ``parts``."""
        self.shared = SharedJoinInputs()
        scope = partial(make_storefront_filter(self.tables, self.settings), parts=parts)
        totals = self.add_up(self.compare(scope))
        mean_input_columns = [
            name for name in totals.columns if name.endswith(("pair_count", "_pct_sum"))
        ]
        self.storefront_totals = materialize(totals.drop(*mean_input_columns))
        self.best_sellers = materialize(self.best_sellers)

    def labels(self, entity: Entity) -> list[str]:
        """Return the names of the leading columns of a summary row."""
        return ["storefront", self.top_flag, entity.id_column, entity.name_column]

    def described(self, df: DataFrame) -> DataFrame:
        """Add the storefront, entity name and best-seller flag columns."""
        named = with_entity_name(df, self.tables["catalog_names"])
        flagged = sales.flag_best_sellers(
            named, self.best_sellers, ENTITY_KEY, self.top_flag
        )
        return flagged.withColumn("storefront", lit(self.settings.storefront))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``row_no`` within each entity kind, ordered by best sellers first, then by id."""
        return with_row_number(df, [desc(self.top_flag), "entity_id"], ["entity_kind"])

    def layout(self) -> list[ReportColumn]:
        """Return the report column definitions for a summary row."""
        flag = self.top_flag
        return [
            ReportColumn("Domain", plain_text("storefront")),
            ReportColumn(
                f"Top {self.top_size} {_KIND_PLACEHOLDER}",
                plain_text(flag),
                flag_colour(flag),
            ),
            ReportColumn(f"{_KIND_PLACEHOLDER} ID", plain_text("entity_id")),
            ReportColumn(f"{_KIND_PLACEHOLDER} Name", plain_text("entity_name")),
            ReportColumn("Total MPNs", plain_text("total_mpn")),
            *self.figure_cells(),
        ]

    def cells(self) -> DataFrame:
        """Unpivot the summary to one row per cell."""
        kind_labels = (
            when(col("entity_kind") == e.kind, e.kind.title()) for e in self.entities
        )
        heading = replace("heading", lit(_KIND_PLACEHOLDER), coalesce(*kind_labels))
        return unpivot_to_cells(self.summary(), ENTITY_KEY, self.layout()).withColumn(
            "heading", heading
        )

    def mail_lines(self, summary: DataFrame) -> tuple[DataFrame, list[ReportSection]]:
        """Render a numbered summary as HTML rows and return them with one section per entity kind."""
        layout = self.layout()
        kinds = [entity.kind for entity in self.entities]
        sections = [
            ReportSection(
                f"Alerted {kind}s",
                [c.heading.replace(_KIND_PLACEHOLDER, kind.title()) for c in layout],
            )
            for kind in kinds
        ]
        section_no = array_position(lit(kinds), col("entity_kind")).cast("int")
        return (
            summary.withColumns(
                {"section_no": section_no, "html": render_html_row(layout)}
            ),
            sections,
        )

    def list_parts(
        self, entity: Entity, cohort: DataFrame, metric_columns: Sequence[str]
    ) -> DataFrame:
        """Return the cohort's distinct listed pairs in report order, on the storefront or not."""
        id_columns = (
            "manufacturer_id",
            "mpn",
            "ptype_id",
            "ptype_group_id",
            "today_vendor_id",
        )
        listed_pairs = (
            self.pairs.filter("is_listed")
            .select(*id_columns, *metric_columns)
            .distinct()
        )
        parts = filter_by_cohort(listed_pairs, cohort, entity)
        named = with_entity_name_columns(
            parts, self.tables["catalog_names"], BRAND, CATEGORY, VENDOR
        )
        best_sellers = select_entity_kind(self.best_sellers, entity)
        flagged = sales.flag_best_sellers(
            named, best_sellers, [entity.id_column], self.top_flag
        )
        leading_columns = (entity.id_column, self.top_flag, entity.name_column)
        report = flagged.select(
            *dict.fromkeys([*leading_columns, *PART_COLUMNS, *metric_columns])
        )
        # The sort keys after the brand reduce skew by splitting a large brand across partitions.
        return report.orderBy(desc(self.top_flag), *id_columns)

    def list_means(
        self, entity: Entity, cohort: DataFrame, measures: Sequence[str]
    ) -> DataFrame:
        """Return the cohort's mean changes as numbered report rows."""
        mean_columns = [f"mean_{measure}_change" for measure in measures]
        means = with_mean_changes(cohort, measures).select(*ENTITY_KEY, *mean_columns)
        entity_means = select_entity_kind(self.numbered(self.described(means)), entity)
        report = entity_means.select(
            "row_no", entity.id_column, self.top_flag, entity.name_column, *mean_columns
        )
        return report.orderBy("row_no")
