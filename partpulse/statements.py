"""Reference implementations of the reports in plain DuckDB SQL, using the default settings.

The files in each package's ``sql`` directory define the expected results without regard to scale,
and the tests compare the Spark jobs against them. Two macros keep the files readable:

* A line ``-- uses: a, b`` includes the statements ``a`` and ``b`` as CTEs.
* ``{n / d}`` is exact division, rounded half away from zero to two decimal places, or null if
  undefined. DuckDB's built-in division would use floating-point arithmetic.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DIVISION_PATTERN = re.compile(r"\{([^{}]+) / ([^{}]+)\}")
_EXACT_DIVISION_SQL = (
    r"((sign(\1) * sign(\2) * ((200 * abs(100 * (\1)::DECIMAL(32,2))::HUGEINT"
    r" + abs(100 * (\2)::DECIMAL(32,2))::HUGEINT)"
    r" // nullif(2 * abs(100 * (\2)::DECIMAL(32,2))::HUGEINT, 0)))::DECIMAL(28,0) * 0.01)"
    r"::DECIMAL(28,2)"
)


def load_statement(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return _DIVISION_PATTERN.sub(
        _EXACT_DIVISION_SQL, f"WITH {ctes}\nSELECT * FROM {name}"
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
