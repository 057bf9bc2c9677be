"""Reference SQL for reports, written for DuckDB over the same tables.

Each ``sql/<report>.sql`` states what the report of that name returns,
independently of the Spark plan, with the tables registered as views under
their own names.  Exact decimals are kept exact in DuckDB by scaling prices to
integers (HUGEINT) and rounding half away from zero by integer division.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
