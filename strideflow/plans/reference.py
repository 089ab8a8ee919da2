"""Reference SQL of the queries, written for DuckDB over the same tables.

Each ``sql/<query>.sql`` states in plain SQL what the query of the same
name returns, computed straight from the stored tables (registered as views
named change_log, risk_feed and step_events).  The test suite runs both and
compares them; the SQL shares no code with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files("strideflow.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``.

    A first line ``-- uses: a, b`` names other queries, or texts in ``sql/shared``,
    that the SQL reads as if they were tables.
    """
    folder = resources.files("strideflow.plans") / "sql"
    path = folder / f"{name}.sql"
    text = (path if path.is_file() else folder / "shared" / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    used = ", ".join(f"{n} AS ({reference_sql(n)})" for n in first.removeprefix("-- uses:").replace(" ", "").split(","))
    return f"WITH {used}\nSELECT * FROM (\n{rest})"
