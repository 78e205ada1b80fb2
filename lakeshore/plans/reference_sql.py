"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job in ``sql/``.

Each file is named after the job it describes and reads the landed tables as
views under their own names.  Jobs whose result is approximate, or that only
exist as a side effect, have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query(name: str) -> str:
    """The reference SQL of one job."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    """Every job with reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
