"""Loads the DuckDB reference SQL, which defines each query's expected result and is not designed to scale."""

import re
from importlib.resources import files

_PLANS_DIR = files(__package__)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` (e.g. ``reports/total_events``) along with the shared views it references."""
    return with_shared_views(_read_sql(name))


def with_shared_views(sql: str) -> str:
    """Prepend a CTE for each view in the ``shared`` directory that the statement depends on."""
    ctes = ",\n".join(
        f"{view} AS (\n{body})"
        for view, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Recursively collect the ``shared`` views referenced by ``sql``, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if (_PLANS_DIR / f"shared/{name}.sql").is_file():
            body = _read_sql(f"shared/{name}")
            views |= {**_resolve_view_dependencies(body), name: body}
    return views


def _read_sql(name: str) -> str:
    return (_PLANS_DIR / f"{name}.sql").read_text(encoding="utf-8")
