"""Reference SQL for queries whose result plain SQL can state.

Each ``.sql`` file beside the operator code holds one query in DuckDB's dialect
over the raw input tables (``grant_rows``, ``saved_filters``, ``gazetteer``,
``country_aliases``, ``project_lookups``). Queries may read two shared
definitions, ``fact`` (``fact_table.sql``) and ``projects``
(``project_amounts.sql``), which ``reference_sql`` puts in front of them. The
test suite runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("grantlens.operators", "grantlens.plans")


def _files() -> dict[str, str]:
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def _body(sql: str) -> str:
    """The statement without leading comment lines or a trailing semicolon."""
    lines = [line for line in sql.strip().splitlines() if not line.startswith("--")]
    return "\n".join(lines).rstrip().rstrip(";")


def with_warehouse(query: str, files: dict[str, str] | None = None) -> str:
    """``query`` preceded by the shared ``fact`` and ``projects`` definitions."""
    files = files or _files()
    return (f"WITH fact AS (\n{_body(files['fact_table'])}\n),\n"
            f"projects AS (\n{_body(files['project_amounts'])}\n)\n"
            f"SELECT * FROM (\n{_body(query)}\n)")


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    files = _files()
    out = {name: with_warehouse(sql, files) for name, sql in files.items()
           if name not in ("fact_table", "project_amounts")}
    out["clean_fact_table"] = with_warehouse("SELECT * FROM fact", files)
    out["project_amounts"] = with_warehouse("SELECT * FROM projects", files)
    # Clearing the recipient list of an unset filter changes nothing.
    out["selectable_geography"] = out["geography"]
    return out
