"""DuckDB statements that state what a query returns, one ``.sql`` file per query.

Each statement reads the raw tables as views named after them. They are
independent restatements used to check the Spark jobs on small folders of
tables; they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {
    path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))
}
