"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfrank.plans import (
    catalog,
    cleaning,
    estimates,
    exports,
    extracts,
    features,
    followups,
    history,
    models,
    monitoring,
    nightly,
    presets,
    publishing,
    scoring,
    steps,
    strategies,
    supply,
)
from shelfrank.streaming import listings as listing_streams
from shelfrank.streaming import monitoring as monitoring_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    catalog,
    nightly,
    scoring,
    strategies,
    features,
    cleaning,
    extracts,
    publishing,
    exports,
    history,
    monitoring,
    supply,
    followups,
    models,
    estimates,
    listing_streams,
    monitoring_streams,
    steps,
    presets,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose only positional parameters are ``spark`` and ``sources``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "sources"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
