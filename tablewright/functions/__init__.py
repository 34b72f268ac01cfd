"""User table functions: the registry and stock join functions.

Importing this package registers the stock functions in the default registry.
"""

from .joins import left_columns_join, lookup_join
from .registry import FunctionRegistry, UnknownFunction, default_registry

__all__ = ["FunctionRegistry", "UnknownFunction", "default_registry", "left_columns_join", "lookup_join"]
