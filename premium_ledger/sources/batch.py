"""Write operations, batches and the interface for stores that commit them atomically."""

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.schemas import TABLES, conform, empty_table
from premium_ledger.sources.tables import LazyTables, Tables

Mode = Literal["append", "upsert", "delete", "replace"]


@dataclass(frozen=True)
class Write:
    """A single write to one table. Upserts and deletes match only rows stored before the batch.

    An upsert contains full rows, and ``changed`` optionally lists the only columns that differ from the
    stored rows. Attempts with the same ``fingerprint`` must write identical rows, so that a retry can
    reuse output completed by an interrupted attempt.
    """

    table: str
    mode: Mode
    rows: DataFrame
    changed: tuple[str, ...] = ()
    fingerprint: str | None = None

    def with_fingerprint(self, fingerprint: str) -> "Write":
        return Write(self.table, self.mode, self.rows, self.changed, fingerprint)

    def stored_rows(self) -> DataFrame:
        """Return the rows cast to the table's schema; for a delete, only the key and fixed columns."""
        df = conform(self.rows, self.table)
        table = TABLES[self.table]
        return df.select(*table.key, *table.fixed) if self.mode == "delete" else df


def append(table: str, df: DataFrame) -> Write:
    return Write(table, "append", df)


def upsert(table: str, df: DataFrame, changed_columns: Sequence[str] = ()) -> Write:
    return Write(table, "upsert", df, tuple(changed_columns))


def delete(table: str, keys_df: DataFrame) -> Write:
    return Write(table, "delete", keys_df)


def replace(table: str, df: DataFrame) -> Write:
    return Write(table, "replace", df)


def written_rows_by_table(spark: SparkSession, writes: Sequence[Write]) -> Tables:
    """Return the rows that ``writes`` insert or update, keyed by table name."""

    def union_writes(table_name: str) -> DataFrame:
        dfs = (
            write.stored_rows()
            for write in writes
            if write.table == table_name and write.mode != "delete"
        )
        return reduce(DataFrame.union, dfs, empty_table(spark, table_name))

    return LazyTables(union_writes)


@dataclass(frozen=True)
class Batch:
    """A group of writes that is committed atomically."""

    writes: Sequence[Write]

    def plus(self, *extra_writes: Write) -> "Batch":
        return Batch([*self.writes, *extra_writes])


Job = Callable[[Tables], Batch]


class ConcurrentRunError(RuntimeError):
    """Raised when a concurrent run commits first. None of this run's writes are committed."""


class SkippedWorkWarning(UserWarning):
    """Issued when a committed run ID is reused, leaving input that has arrived since unprocessed."""


def warn_skipped(description: str, run_id: str) -> None:
    warnings.warn(
        f"{description} since run {run_id} wait for a new run",
        SkippedWorkWarning,
        stacklevel=3,
    )


class Store(Protocol):
    spark: SparkSession

    def tables(self) -> Tables:
        """Return a snapshot of the tables as of the latest commit."""

    def has_run(self, run_id: str) -> bool:
        """Return whether ``run_id`` has been committed."""

    def run(self, job: Job, run_id: str | None = None) -> Tables:
        """Run ``job`` on the current tables, commit its batch and return the written rows.

        Idempotent per ``run_id``: a run that is already committed is not executed again.
        """
