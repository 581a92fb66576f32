"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They favour clarity over speed, share no code with
the Spark jobs, and provide the expected results when testing those jobs.
"""

from __future__ import annotations

from importlib.resources import files

# Common table expressions (CTEs) available to every statement, in dependency order.
SHARED_VIEWS = (
    ("sources", "normalised_feed_views"),
    ("sources", "delivery_views"),
    ("features", "mart_views"),
)
# Additional CTEs for statements that query the mart after lookup table changes.
CHANGE_VIEWS = ("plans", "lookup_change_views")


def _read(package: str, name: str) -> str:
    return (files(f"shelfcast.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def with_shared_views(statement: str, mart_source: str = "sales") -> str:
    """Prepend the shared CTEs to `statement`, building `mart` from the `mart_source` view."""
    views = ",\n".join(_read(package, name) for package, name in SHARED_VIEWS)
    return f"WITH\n{views.replace('$mart_source', mart_source)}\nSELECT * FROM (\n{statement}\n)"


def with_changed_mart(
    statement: str, lookup_source: str, mart_source: str = "sales"
) -> str:
    """Prepend the shared CTEs plus `changed_mart`, built from `mart_source` after the changes in `lookup_source`."""
    mart_views = _read(*SHARED_VIEWS[-1]).replace("$mart_source", mart_source)
    views = (
        _read(*CHANGE_VIEWS)
        .replace("$lookup_source", lookup_source)
        .replace("$mart_views", mart_views)
    )
    return with_shared_views(f"WITH\n{views}\nSELECT * FROM (\n{statement}\n)")


def sql_definition(package: str, name: str, mart_source: str = "sales") -> str:
    """Load the statement `name` from `package`, ready to run against views named after the input tables."""
    statement = _read(package, name)
    if "changed_mart" in statement:
        return with_changed_mart(statement, "tabled_lookup_changes", mart_source)
    return with_shared_views(statement, mart_source)
