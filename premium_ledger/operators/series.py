"""The ledger's id series, each of which continues from its high-water mark."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.session import run_concurrently
from premium_ledger.sources.tables import Tables

# Maps each series to the table and column that store its ids.
SERIES_COLUMNS = {
    "collection_id": ("collections", "id"),
    "collection_serial": ("collections", "serial"),
    "accepted_id": ("accepted", "id"),
    "trn_id": ("gl_transactions", "id"),
    "invoice_serial": ("invoices", "serial"),
    "netting_id": ("nettings", "netting_id"),
}
COLLECTION_SERIES = ("collection_id", "collection_serial", "accepted_id")


def get_high_water_marks(tables: Tables) -> dict[str, int]:
    """Return the high-water marks recorded by previous runs. There are few series, so collecting is safe."""
    return dict(tables["series_marks"].dropna().groupBy("series").max("mark").collect())


def last_values(
    tables: Tables, marks: Mapping[str, int], names=tuple(SERIES_COLUMNS)
) -> dict[str, int]:
    """Return the last value of each named series, or 0 if it has none.

    Only rows above a series' high-water mark are read. This lets the scan skip historical data, still picks
    up rows added by other writers, and avoids reusing the ids of deleted rows.
    """

    def get_last_value(name: str) -> int:
        table, column = SERIES_COLUMNS[name]
        new_rows = (
            tables[table].filter(F.col(column) > marks[name])
            if name in marks
            else tables[table]
        )
        [max_value] = new_rows.agg(F.max(column)).first()
        return marks.get(name, 0) if max_value is None else max_value

    spark = tables["series_marks"].sparkSession
    return dict(
        zip(
            names,
            run_concurrently(spark, (partial(get_last_value, name) for name in names)),
        )
    )


def compute_high_water_marks(rows: DataFrame, **values: Column | str) -> DataFrame:
    """Build ``series_marks`` rows holding the maximum value of each series in ``rows``."""
    max_values = rows.agg(
        *(F.max(value).cast("bigint").alias(name) for name, value in values.items())
    )
    return max_values.unpivot([], list(values), "series", "mark")
