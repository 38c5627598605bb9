"""Registry of the queries that can be run by name.

A query is a public function in one of the packages below whose first two parameters are ``spark``
and ``data_dir``. Queries are discovered automatically for the CLI and the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from partpulse import jobs, models, plans, streaming

Query = Callable[..., DataFrame]


def _find_queries() -> Iterator[Query]:
    for package in (jobs, streaming, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _has_query_signature(member)
                ):
                    yield member


def _has_query_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]


QUERIES: dict[str, Query] = {query.__name__: query for query in _find_queries()}
