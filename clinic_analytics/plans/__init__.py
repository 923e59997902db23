"""Queries over the hospital tables, grouped by subject.

``sql/`` holds plain relational statements of what several queries compute,
written for an embedded SQL engine over the same tables.  They state each
result in the most direct form (OR joins, range joins, repeated aggregates)
and serve as the independent check of the Spark plans in the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from clinic_analytics.functions.dates import REPORT_DATE

SQL_DIR = Path(__file__).with_name("sql")

# Values substituted into the statements unless given.
SQL_DEFAULTS = {"as_of": REPORT_DATE.isoformat(), "patient_id": 28, "term": "fever", "k": 20}


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    """The statement stored for ``name`` with parameters filled in."""
    values = dict(SQL_DEFAULTS)
    values.update({k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()})
    text = (SQL_DIR / f"{name}.sql").read_text()
    return Template(text).safe_substitute(values)
