"""DuckDB statements that state what a job returns, used to test the Spark jobs.

Each `sql/<name>.sql` file is one query over the input tables registered as
views under their own names.  Files that start with `-- uses: curated_fact`
may refer to `raw_clean` and `fact`, the shared definitions in
`sql/curated_fact.sql`, which are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "curated_fact"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def with_shared(body: str) -> str:
    """Wraps a statement that refers to `raw_clean` and `fact` with their definitions."""
    shared = "\n".join(line for line in _read(SHARED).splitlines() if not line.startswith("--"))
    return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql(name: str) -> str:
    body = _read(name)
    if body.lstrip().startswith(f"-- uses: {SHARED}"):
        return with_shared(body)
    return body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)
