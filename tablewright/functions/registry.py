"""Registry of user functions that build tables.

A custom table names its function in the spec (``"function": "name"``).  The
function is looked up here, called as ``f(context, spec)`` with the whole spec,
and must return a DataFrame; the table's comment, properties and quality rules
are then applied as for any other table.  An unknown name is an error naming
it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..plans.specs import SpecError


class UnknownFunction(SpecError):
    """A spec names a function that is not registered."""

    def __init__(self, name: str):
        self.name = name
        super().__init__(f"no table function is registered as {name!r}")


class FunctionRegistry:
    """Name → table function mapping."""

    def __init__(self) -> None:
        self._functions: dict[str, Callable[..., DataFrame]] = {}

    def register(self, name: str | None = None):
        """Decorator registering a function under ``name`` (default: its own
        name)."""

        def wrap(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
            self._functions[name or function.__name__] = function
            return function

        return wrap

    def add(self, name: str, function: Callable[..., DataFrame]) -> None:
        self._functions[name] = function

    def get(self, name: str) -> Callable[..., DataFrame]:
        try:
            return self._functions[name]
        except KeyError:
            raise UnknownFunction(name) from None

    def __contains__(self, name: str) -> bool:
        return name in self._functions


default_registry = FunctionRegistry()
