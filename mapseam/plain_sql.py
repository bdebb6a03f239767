"""Reference implementations of the simpler jobs in DuckDB SQL, used by tests to verify results.

Each statement is named after its job and lives in the ``sql`` directory next to it. The
statements read the input tables as views and may use the common table expressions in
``plans/sql/_shapes.sql``, which explode the geometries.
"""

from __future__ import annotations

from importlib.resources import files


def build_sql_statements() -> dict[str, str]:
    """Return the complete SQL statement for each job that has one, keyed by job name."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for file in files("mapseam").joinpath(package, "sql").iterdir()
    }
    shared_ctes = queries.pop("_shapes")
    return {
        name: f"{shared_ctes}\nSELECT * FROM (\n{sql})"
        for name, sql in sorted(queries.items())
    }
