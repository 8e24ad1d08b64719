"""DuckDB SQL equivalents of the queries.

``sql/<name>.sql`` is a query's reference implementation, written for clarity rather than scale.
The tests compare each query's output against it.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def equivalent_sql() -> dict[str, str]:
    """Return the SQL for every query that has an exact equivalent, keyed by query name."""
    files = (file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): standalone_sql(file.read_text())
        for file in files
    }


def standalone_sql(body: str) -> str:
    """Prepend the shared views that ``body`` uses as CTEs, and expand ``$reader(x)`` macros."""
    ctes: list[str] = []
    for name, view in reversed(_parse_sections("views.sql").items()):
        if re.search(rf"\b{name}\b", " ".join([body, *ctes])):
            ctes.insert(0, f"{name} AS (\n{view}\n)")
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)" if ctes else body
    for name, expression in _parse_sections("readers.sql").items():
        sql = re.sub(
            rf"\${name}\(([\w.]+)\)",
            lambda match: expression.replace("@", match[1]),
            sql,
        )
    return sql


def _parse_sections(file_name: str) -> dict[str, str]:
    """Split a shared SQL file into sections, keyed by the name in each ``-- name:`` header."""
    parts = re.split(
        r"^-- (\w+):.*\n",
        (_SQL_DIR / "shared" / file_name).read_text(),
        flags=re.MULTILINE,
    )
    return {name: text.strip() for name, text in zip(parts[1::2], parts[2::2])}
