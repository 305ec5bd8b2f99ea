"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each definition is stored in a ``sql`` directory next to its job. They favour clarity over speed,
and the tests compare job output against them. A ``-- uses: a, b`` directive on the first line
declares the definitions that a statement reads as tables. ``${name}`` inlines a definition instead,
so that its table references resolve in the enclosing scope.
"""

from pathlib import Path
from string import Template

_USES_DIRECTIVE = "-- uses:"


def list_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for a definition, over views named after the input tables."""
    paths = list_definition_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = paths[cte_name].read_text(encoding="utf-8").strip()
        if sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        template = Template(sql)
        subqueries = {
            key: build_sql_definition(key) for key in template.get_identifiers()
        }
        ctes[cte_name] = template.substitute(subqueries)

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql}\n)" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
