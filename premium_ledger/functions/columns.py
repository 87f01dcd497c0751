"""Helpers for building the long select lists that define accounting documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword argument name."""
    return [
        F.expr(f"{column} AS {name}") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def literal_columns(**values) -> list[Column]:
    """Return a literal column for each value, aliased to its keyword argument name."""
    return [F.lit(value).alias(name) for name, value in values.items()]
