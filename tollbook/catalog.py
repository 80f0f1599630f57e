"""Job discovery. A job is any public function whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tollbook import models, plans, streaming

# Modules whose jobs scan entire raw API pages or downloaded files.
_RAW_FEED_MODULES = (
    "pages",
    "pulls",
    "releases",
    "upkeep",
    "raw_feeds",
    "from_raw",
    "answers",
    "landing",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(inspect.signature(func).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = func
    return jobs


def reads_raw_feeds(job: Callable[..., DataFrame]) -> bool:
    """Return whether a job reads raw feeds, whose rows can be megabytes each."""
    return job.__module__.rpartition(".")[2] in _RAW_FEED_MODULES
