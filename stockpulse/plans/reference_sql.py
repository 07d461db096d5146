"""Reference SQL of the reports, for DuckDB, used to check the Spark plans.

Each ``{name}.sql`` file beside this module states, in plain SQL over the ten
source tables (registered as views under their own names), what the report
of that name returns.  ``$AS_OF`` stands for the report time.
"""

from __future__ import annotations

from pathlib import Path

from stockpulse.functions.periods import parse_as_of

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str, as_of=None) -> str:
    """The SQL text of report ``name`` with the report time filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    if as_of is not None:
        ts = parse_as_of(as_of).isoformat(sep=" ")
        text = text.replace("$AS_OF", f"TIMESTAMP '{ts}'")
    return text


def reference_report_counts(names: list[str], as_of=None) -> str:
    """SQL giving ``(report_name, row_count)`` for the named reports."""
    parts = [f"SELECT '{n}' AS report_name, count(*) AS row_count FROM (\n"
             f"{reference_sql(n, as_of)}\n)" for n in names]
    return "\nUNION ALL\n".join(parts)


def reference_section_counts(sections: list[tuple[str, str]], as_of=None) -> str:
    """SQL giving ``(section, position, row_count)`` for a bundle whose
    sections are ``(section name, report name)`` pairs, in order."""
    parts = [f"SELECT '{label}' AS section, CAST({i} AS INTEGER) AS position, "
             f"count(*) AS row_count FROM (\n{reference_sql(n, as_of)}\n)"
             for i, (label, n) in enumerate(sections, start=1)]
    return "\nUNION ALL\n".join(parts)
