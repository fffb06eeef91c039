"""Look up the built-in queries and their reference SQL by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), _is_query
        )
        if function.__module__ == module.name and not name.startswith("_")
    }


def sql_of(query: Query, decoded: bool = False) -> str | None:
    """Return a query's DuckDB SQL over stored tables or ``decoded`` workbooks, if defined."""
    suffix = "_DECODED_SQL" if decoded else "_SQL"
    return getattr(inspect.getmodule(query), query.__name__.upper() + suffix, None)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
