"""Registry of the named queries available from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tocsin.plans import (
    alert_handling,
    ingestion,
    live,
    log_alerting,
    log_reports,
    log_templates,
    log_views,
    metric_checks,
    raw_series,
)

_MODULES = (
    ingestion,
    log_views,
    log_reports,
    log_templates,
    log_alerting,
    metric_checks,
    raw_series,
    alert_handling,
    live,
)

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(*_MODULES)
