"""Reference SQL for validating job results against a second engine (DuckDB).

Each query is named after its job and stored in the ``sql`` directory next to the job's code. The
queries favour clarity over scalability, using self-joins and cross joins that the jobs avoid.
``$name`` is a placeholder for the common table expression in ``plans/sql/shared/name.sql``.
"""

from importlib.resources import files
from string import Template


def load_equivalent_sql() -> dict[str, str]:
    """Return the available reference queries by job name. They read views named like the inputs."""
    shared_ctes = {
        name: f"{name} AS (\n{sql})"
        for name, sql in _read_sql_files("plans/sql/shared").items()
    }
    queries = {**_read_sql_files("plans/sql"), **_read_sql_files("streaming/sql")}
    return {
        name: Template(sql).substitute(shared_ctes)
        for name, sql in sorted(queries.items())
    }


def _read_sql_files(directory: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files("qxbook").joinpath(directory).iterdir()
        if entry.name.endswith(".sql")
    }
