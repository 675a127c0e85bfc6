"""Reference SQL for the jobs, stated independently of the Spark code.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, tables as views
under their names) what the job of the same name returns, with the same run
parameters derived from the control tables. Tests run both and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_for(name: str) -> str:
    """The SQL of a job. A line ``-- include NAME`` stands for the common table expressions in ``sql/shared/NAME.sql``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"-- include (\w+)\n", lambda m: (SQL_DIR / "shared" / f"{m[1]}.sql").read_text(), text)


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
