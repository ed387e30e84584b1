"""Registry of the jobs that run on a data directory, and their reference SQL.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If its result can be
expressed in SQL, ``<job name>.sql`` is stored next to its module. That SQL targets DuckDB and
favors readability; the tests validate each job's output against it.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("rigwatch.plans", "rigwatch.streaming")
_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_reference_sql(function: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the data directory's tables, or None if it has none."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``{{name}}`` with the query in ``name.sql``."""

    def render_subquery(match: re.Match) -> str:
        (subquery_path,) = Path(__file__).parent.rglob(f"{match[1]}.sql")
        return f"(\n{_render_sql_template(subquery_path)})"

    return _SUBQUERY.sub(render_subquery, path.read_text(encoding="utf-8"))
