"""DataFrame operators: quality rules and type-2 history."""
