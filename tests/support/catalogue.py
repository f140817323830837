"""Discover the built-in queries and their equivalent SQL statements, where available."""

import importlib
import inspect
import pkgutil

import citerate.queries

_QUERY_MODULES = {
    module_info.name: importlib.import_module(f"citerate.queries.{module_info.name}")
    for module_info in pkgutil.iter_modules(citerate.queries.__path__)
}

QUERIES = {
    name: function
    for module in _QUERY_MODULES.values()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
}

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module_name, module in _QUERY_MODULES.items()
    for name in QUERIES
    if module_name.endswith("_sql") and hasattr(module, name.upper())
}
