"""Ready-made queries over a folder of tables.

Each query is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs from ``root`` and returns its result lazily.  Some queries have a
DuckDB SQL statement of the same name beside them (``<name>.sql``) that states
the same result independently; the tests compare the two.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement stored beside the query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
