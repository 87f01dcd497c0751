"""Helpers for nullable array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_size_or_zero(array_col: Column | str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0))


def coalesce_to_empty_array(array_col: Column | str) -> Column:
    return F.coalesce(array_col, F.array())


def sort_nulls_last(array_col: Column | str, *fields: str) -> Column:
    """Sort an array of structs by ``fields`` in ascending order, nulls last."""

    def with_sort_key(entry: Column) -> Column:
        sort_key = (
            part for name in fields for part in (entry[name].isNull(), entry[name])
        )
        return F.struct(F.struct(*sort_key).alias("key"), entry.alias("entry"))

    return F.sort_array(F.transform(array_col, with_sort_key))["entry"]
