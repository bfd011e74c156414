"""DuckDB reference queries for independently verifying job output.

Each query lives in a ``sql`` directory next to the code it verifies. The queries are written for clarity on small data,
not for scale. A ``-- uses: a, b`` line declares dependencies on other queries, which become available as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, both job queries and helpers used only by other statements."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def expected_sql(name: str) -> str:
    """Build the reference query ``name`` with its dependencies as CTEs. It reads from views of the input tables."""
    statements: dict[str, str] = {}

    def load_statement(statement_name: str) -> None:
        if statement_name not in statements:
            (path,) = _PACKAGE_DIR.glob(f"*/sql/{statement_name}.sql")
            sql = path.read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    load_statement(dependency)
            statements[statement_name] = sql

    load_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
