"""Reference SQL for DuckDB that defines the expected query results in tests.

The statements favour clarity and correctness over performance. A statement declares any dependencies
on its first line, in the form ``-- uses: silver_flatten, order_current_state``.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def load_statements(*folders: Path) -> dict[str, str]:
    """Load each ``<name>.sql`` in the folders as a standalone query over the input tables, with dependencies as CTEs."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            *(
                dep
                for direct_dep in direct_deps
                for dep in resolve_dependencies(direct_dep.strip())
            ),
            name,
        ]

    def build_standalone_query(name: str) -> str:
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in sorted(sql_by_name)}
