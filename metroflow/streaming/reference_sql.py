"""Reference SQL for the ride-stream jobs, over the message log as a table.

A stream's final result, once its input is drained, equals a batch statement
over the whole log; these DuckDB-dialect files state it for the tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

DEPENDENCIES: dict[str, tuple[str, ...]] = {
}


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def query(name: str) -> str:
    deps = DEPENDENCIES.get(name, ())
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement(name)}\n)"
