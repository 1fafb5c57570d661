"""Reference implementations of the queries in single-node DuckDB SQL.

The statements in `sql/` share no logic with the Spark code, and the tests compare the two. A file
may begin with `-- uses: a, b` to include other files as named CTEs. With `a AS table`, the CTE
shadows that input table in all subsequent statements.
"""

from importlib import resources

USES_DIRECTIVE = "-- uses:"

_SQL_FOLDER = resources.files("pagetide.plans") / "sql"


def has_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Sampling, sketch and model queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    statements: dict[str, str] = {}
    _resolve_dependencies(name, statements)
    main_query = statements.pop(name)
    if not statements:
        return main_query
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query}\n)"


def _resolve_dependencies(reference: str, statements: dict[str, str]) -> None:
    """Add a statement and its transitive dependencies to `statements` in topological order."""
    name, _, alias = reference.partition(" AS ")
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    if sql.startswith(USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
            _resolve_dependencies(dependency.strip(), statements)
    statements.setdefault(alias or name, sql)
