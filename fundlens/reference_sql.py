"""DuckDB statements that state what a report returns, for testing the Spark plans.

Each statement reads the input tables registered as views under their own
names (``deposit_snapshots``, ``loan_snapshots``, ``funding_lines``,
``funding_line_changes``, ``run_log``).  Statements live as ``.sql`` files
beside the operators they describe; shared fragments are spliced in with
``$name`` placeholders.
"""

from __future__ import annotations

import re

from datetime import date
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "operators"



def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str, **params) -> str:
    """The DuckDB statement for report ``name`` with fragments and parameters filled in."""
    values: dict[str, str] = {}
    for key, value in params.items():
        values[key] = f"DATE '{value.isoformat()}'" if isinstance(value, date) else str(value)
    values.setdefault("report_date", _strip_comments(_raw("latest_business_date")))

    def expand(text: str, depth: int = 0) -> str:
        if depth > 8:
            raise ValueError("fragments nest too deeply")
        mapping = dict(values)
        for frag in set(re.findall(r"\$([a-z_]+)", text)) - set(values):
            if (SQL_DIR / f"{frag}.sql").exists():
                mapping[frag] = expand(_strip_comments(_raw(frag)), depth + 1)
        return Template(text).safe_substitute(mapping)

    return expand(_strip_comments(_raw(name))).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
