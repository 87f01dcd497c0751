"""Read business tables stored as ``<name>.parquet`` files or directories."""

import re
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.schemas import BUSINESS_TABLES, TABLES, empty_table, conform_source
from premium_ledger.sources.files import Folder

Tables = Mapping[str, DataFrame]
# Filters a DataFrame on the given key column without a shuffle. May return false positives.
KeyFilter = Callable[[DataFrame, str], DataFrame]

BYTES_PER_BATCH = 8 << 30


def apply_key_filter(
    df: DataFrame, key: str, key_filter: KeyFilter | None
) -> DataFrame:
    return df if key_filter is None else key_filter(df, key)


class LazyTables(Mapping):
    """A mapping of declared table names to DataFrames, each opened on first access and then reused."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_sifted: Callable | None = None,
    ):
        self._open_table = open_table
        self.open_sifted = open_sifted
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def read_filtered(
    tables: Tables, name: str, key: str, key_filter: KeyFilter | None
) -> DataFrame:
    """Read a table with a key filter. A merge-on-read store pushes the filter below its merge join."""
    if key_filter and isinstance(tables, LazyTables) and tables.open_sifted:
        return tables.open_sifted(name, key, key_filter)
    return apply_key_filter(tables[name], key, key_filter)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and apply its schema. Raise ``SchemaError`` if a required column is missing.

    A table populated only by this library's jobs is returned empty if it does not exist in ``data_dir``.
    """
    if name not in BUSINESS_TABLES and not Folder(spark, data_dir).has(
        f"{name}.parquet"
    ):
        return empty_table(spark, name)
    return conform_source(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    return LazyTables(lambda name: read_table(spark, data_dir, name))


def query_tables(
    spark: SparkSession, tables: Tables, sql: str, **arguments
) -> DataFrame:
    """Run a Spark SQL query, binding ``{name}`` to a table and ``:name`` to a keyword argument."""
    return spark.sql(
        sql,
        arguments,
        **{name: tables[name] for name in re.findall(r"\{([a-z_]+)\}", sql)},
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a business table's existing and newly added files as a stream.

    Each micro-batch is limited to ``files_per_batch`` files if given, otherwise to about ``BYTES_PER_BATCH``.
    """
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(TABLES[name].ddl)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob, which can also match a single file; a literal path must be a directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
