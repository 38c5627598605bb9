"""Render report rows as cells, HTML tables and email bodies."""

import html
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    nvl2,
    stack,
)

from partpulse.functions.text import escape_html

_PAGE_START = (
    "<html><head><style>table{border-collapse:collapse}"
    "th,td{border:1px solid #999;padding:4px 10px}</style></head><body>"
)
_PAGE_END = "</body></html>"


@dataclass(frozen=True)
class ReportColumn:
    """Display settings for a report column. ``text`` is unescaped and never null."""

    heading: str
    text: Column
    colour: Column | None = None


@dataclass(frozen=True)
class ReportSection:
    """The title and column headings of one table in an email."""

    title: str
    headings: Sequence[str]


def unpivot_to_cells(
    report_df: DataFrame, keys: Sequence[str], columns: Sequence[ReportColumn]
) -> DataFrame:
    """Unpivot to one row per cell: keys, ``column_no``, ``heading``, ``cell_text``, ``colour``."""
    values = (
        value
        for column_no, column in enumerate(columns, start=1)
        for value in (
            lit(column_no),
            lit(column.heading),
            column.text,
            lit(column.colour),
        )
    )
    stacked = stack(lit(len(columns)), *values)
    return report_df.select(
        *keys, stacked.alias("column_no", "heading", "cell_text", "colour")
    )


def render_html_row(columns: Sequence[ReportColumn]) -> Column:
    return format_string(
        f"<tr>{'<td>%s</td>' * len(columns)}</tr>", *map(_render_cell_html, columns)
    )


def aggregate_html_rows(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, add up ``row_count`` and concatenate ``html`` by ``row_no`` into ``html_rows``."""
    sorted_rows_sql = "sort_array(collect_list(struct(row_no, html)))"
    return report_df.groupBy(*keys).agg(
        expr("count(*) AS row_count"),
        expr(f"array_join({sorted_rows_sql}.html, '') AS html_rows"),
    )


def build_email_bodies(
    report_df: DataFrame, intro: str, sections: Sequence[ReportSection]
) -> DataFrame:
    """Return ``report_rows`` and an HTML ``body`` per ``audience`` and ``subject`` in the input.

    Each input row needs a 1-based ``section_no``, a ``row_no`` and its ``html``. Every section is
    rendered as a table containing all of its rows.
    """
    emails = (
        aggregate_html_rows(report_df, ["audience", "subject", "section_no"])
        .groupBy("audience", "subject")
        .agg(
            expr("sum(row_count) AS report_rows"),
            expr(
                "map_from_entries(collect_list(struct(section_no, html_rows))) AS tables"
            ),
        )
    )
    tables = (
        _render_html_table(section, section_no)
        for section_no, section in enumerate(sections, 1)
    )
    header = lit(f"{_PAGE_START}<p>{html.escape(intro)}</p>")
    body = concat(header, *tables, lit(_PAGE_END))
    return emails.select("audience", "subject", "report_rows", body.alias("body"))


def _render_cell_html(cell: ReportColumn) -> Column:
    text = escape_html(cell.text)
    if cell.colour is None:
        return text
    coloured_text = format_string('<span style="color:%s">%s</span>', cell.colour, text)
    return nvl2(cell.colour, coloured_text, text)


def _render_html_table(section: ReportSection, section_no: int) -> Column:
    headings = "".join(
        f"<th>{html.escape(heading)}</th>" for heading in section.headings
    )
    return concat_ws(
        "",
        lit(f"<h3>{html.escape(section.title)}</h3><table><tr>{headings}</tr>"),
        expr(f"try_element_at(tables, {section_no})"),
        lit("</table>"),
    )
