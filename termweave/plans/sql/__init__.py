"""Reference SQL for queries whose result plain SQL can state.

Each ``NAME.sql`` file states what the query of that name returns, as DuckDB SQL
over the input tables registered as views under their own names. The tests run
every file and compare its rows with the Spark job's. The macros in
``_macros.sql`` define the tokenizer and lower-casing in DuckDB terms.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def macros() -> str:
    """DuckDB macro definitions the reference SQL relies on."""
    return (HERE / "_macros.sql").read_text()


def query_sql(name: str) -> str:
    """The reference SQL of one query, without the macros."""
    return (HERE / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name → runnable SQL text: the macro definitions, then the query."""
    head = macros()
    return {
        p.stem: head + "\n" + p.read_text() for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")
    }
