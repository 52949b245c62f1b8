"""Discover registered jobs and load their equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from pathlib import Path

from tallyhouse import jobs
from tallyhouse.jobs.common import REGISTRY, Job

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)\}\}")


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        importlib.import_module(module.name)
    return dict(REGISTRY)


def load_equivalent_sql(job: Job) -> str | None:
    """Load the job's equivalent DuckDB SQL from ``<job name>.sql`` next to its module, if any.

    Each ``{{folder/name}}`` include expands to the shared CTEs in the referenced file.
    """
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    root = Path(__file__).parent
    text = path.read_text(encoding="utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(
        lambda include: _expand_includes(root / f"{include[1]}.sql"), text
    )
