"""Reference SQL that specifies the expected result of each query.

A file's `-- uses:` line lists the `.sql` files it depends on, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether the named query has a SQL specification."""
    return name in _SQL_FILES


def build_specification_sql(name: str) -> str:
    """Build a query's SQL as a single statement over views named after the stored tables."""
    *dependencies, _ = _resolve_dependencies(name)
    ctes = [
        f"{dependency} AS (\n{_read_sql(dependency)})" for dependency in dependencies
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{_read_sql(name)})"])
        + "\nFROM result"
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
    ).split()
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
