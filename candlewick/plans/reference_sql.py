"""DuckDB statements stating what some jobs return, used to test those jobs.

Each ``sql/<job>.sql`` file runs over the tables registered as views under
their names. ``{latest_quotes}``, ``{asof_bars}``, ``{screen_base}`` and ``{pattern}`` stand
for shared common-table expressions kept in ``sql/_*.part``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _part(name: str) -> str:
    return (SQL_DIR / f"_{name}.part").read_text().strip()


def expand(text: str) -> str:
    """Replace the shared expression names in a statement with their text."""
    for name in ("latest_quotes", "asof_bars", "screen_base", "pattern", "backtest"):
        text = text.replace("{" + name + "}", _part(name))
    return text


def reference_sql(job: str) -> str:
    return expand((SQL_DIR / f"{job}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
