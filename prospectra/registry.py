"""Registry of the library's jobs by name, and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from prospectra.plans import (
    catalogue,
    crawl,
    enrichment,
    fetching,
    guide,
    institutions,
    links,
    parsing,
    predictions,
    profiling,
    saved_files,
    scores,
    scrape,
    site_audit,
)
from prospectra.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOB_MODULES = (
    scrape,
    crawl,
    links,
    fetching,
    parsing,
    catalogue,
    saved_files,
    site_audit,
    profiling,
    scores,
    institutions,
    enrichment,
    predictions,
    guide,
    streaming,
)

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Jobs that send requests to live sites.
NETWORK_JOBS = ("fetch_live_pages", "crawl_sites")

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_reference_sql(name: str) -> str | None:
    """Return a DuckDB query that reproduces the job's result from the input tables, or None if it has no SQL file.

    A SQL file may reference another by name. Its dependencies are prepended as common table expressions (CTEs).
    """
    if name not in _SQL_FILES:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
