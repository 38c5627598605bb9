import re

import pytest
from partpulse.operators.digest import ReportSection, build_email_bodies


def test_email_renders_rows_in_order_and_headers_for_empty_tables(spark):
    lines = spark.range(5, 0, -1).selectExpr(
        "id AS row_no", "concat('[', id, ']') AS html"
    )
    lines = lines.selectExpr(
        "*", "'US' AS audience", "'News' AS subject", "2 AS section_no"
    )
    sections = [ReportSection("Empty", ["A"]), ReportSection("Long", ["B > C"])]
    (email,) = build_email_bodies(lines, "Hello", sections).collect()
    assert email.report_rows == 5
    assert "<h3>Empty</h3><table><tr><th>A</th></tr></table><h3>Long</h3>" in email.body
    assert "<th>B &gt; C</th></tr>[1][2][3][4][5]</table>" in email.body
