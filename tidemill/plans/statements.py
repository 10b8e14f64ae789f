"""Reference SQL statements for verifying query results against DuckDB.

A statement may start with ``-- uses: a, b`` to depend on other statements in the same directory.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statement(subject: str, name: str) -> str:
    """Load ``plans/<subject>/sql/<name>.sql`` as one query with dependencies inlined as CTEs."""
    sql_dir = files(__package__) / subject / "sql"
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = (sql_dir / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(body):
            for dependency in line.split(", "):
                add_cte(dependency)
        cte_bodies[cte_name] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
