"""DuckDB SQL reference implementations that the tests compare each job's result against.

The statements live in ``sql`` directories next to the jobs, one file per result. They favor
readability over scalability and can reference each other as tables by file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL statements from the library and ``extra_dirs``, keyed by name."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    paths = sorted(path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[name])
    dependencies = [
        dep
        for table in tables
        if table in statements
        for dep in resolve_dependencies(table, statements)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_standalone_query(name: str, statements: Mapping[str, str]) -> str:
    """Build a query that inlines its dependencies as CTEs and reads only the source tables."""
    ctes = (
        f"{dep} AS (\n{statements[dep]})"
        for dep in resolve_dependencies(name, statements)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
