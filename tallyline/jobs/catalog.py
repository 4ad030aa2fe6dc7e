"""Job registry, plus reference SQL for the jobs that return exact results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tallyline.jobs import (
    audits,
    estimates,
    feed,
    loading,
    models,
    reconciliation,
    repairs,
    reports,
    streams,
)

_JOB_MODULES = (
    loading,
    reconciliation,
    feed,
    audits,
    reports,
    repairs,
    streams,
    estimates,
    models,
)
_SQL_DIR = files(__package__) / "sql"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql() -> dict[str, str]:
    """Return DuckDB reference queries by job name. They define results and need not scale."""
    filenames = sorted(
        file.name for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )
    return {
        filename.removesuffix(".sql"): _read_sql(filename) for filename in filenames
    }


def expand_sql(template: str) -> str:
    """Replace each `{{name}}` placeholder with the subquery in `sql/shared/name.sql`."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"({_read_sql(f'shared/{match[1]}.sql')})",
        template,
    )


def _read_sql(relative_path: str) -> str:
    return expand_sql((_SQL_DIR / relative_path).read_text(encoding="utf-8"))
