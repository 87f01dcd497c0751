"""A merge-on-read Parquet store: read-only base tables plus the changes from each committed run.

A run writes only its changed rows, to a new directory per write, followed by a small commit file that
lists those directories. Readers only follow commit files, so they never see a partial run.
Files are never overwritten or deleted.
"""

import dataclasses
import json
import logging
import uuid
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.schemas import TABLES, empty_table
from premium_ledger.session import new_work_folder, run_concurrently
from premium_ledger.sources.batch import Batch, ConcurrentRunError, Job, Mode, Write
from premium_ledger.sources.files import Folder
from premium_ledger.sources.tables import (
    LazyTables,
    Tables,
    read_filtered,
    read_tables,
    apply_key_filter,
)

log = logging.getLogger(__name__)

ADDITIVE_MODES = ("append", "upsert", "replace")
SUPERSEDING_MODES = ("upsert", "delete")


@dataclasses.dataclass(frozen=True)
class Part:
    """The output directory of one completed write."""

    table: str
    mode: Mode
    path: str


class Warehouse:
    """A store with base tables in ``data_dir`` and all subsequent changes under ``state_dir``.

    ``state_dir`` defaults to a new directory under the cluster's shared directory. Runs on the same
    instance are serialized. If another process commits first, the run fails without committing anything.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, state_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._state = Folder(spark, state_dir or new_work_folder(spark, "books"))
        self._opening_path = Folder(spark, data_dir).path
        if self._opening_path == self._state.path:
            raise ValueError(
                "the changes need a folder of their own, apart from the opening tables"
            )
        self._runs: dict[str, list[Part]] = {}
        self._turn = RLock()

    @property
    def state_dir(self) -> str:
        return self._state.path

    @property
    def current_dir(self) -> str:
        """The directory to pass to ``open_tables`` to read the latest snapshot."""
        return self.state_dir if self._parts() else self.data_dir

    def tables(self) -> Tables:
        """Return a snapshot of the tables as of the latest commit."""
        read_snapshot = partial(
            self._current, open_tables(self.spark, self.data_dir), self._parts()
        )
        return LazyTables(read_snapshot, open_sifted=read_snapshot)

    def written(self) -> Tables:
        """Return all rows written by committed runs, including those later updated or deleted."""
        return LazyTables(partial(self._written, self._parts()))

    def has_run(self, run_id: str) -> bool:
        self._parts()
        return run_id in self._runs

    def run(self, job: Job, run_id: str | None = None) -> Tables:
        """Run ``job`` on the current tables, commit its batch and return the written rows.

        Idempotent per ``run_id``: a run that is already committed is not executed again.
        """
        run_id = run_id or uuid.uuid4().hex
        with self._turn:
            tables = self.tables()
            version = self._next_version()
            if run_id not in self._runs:
                self._commit(run_id, version, self.stage(job(tables)))
            return LazyTables(partial(self._written, self._runs[run_id]))

    def stage(self, batch: Batch) -> list[Part]:
        """Execute a batch's writes concurrently without committing them."""
        return run_concurrently(
            self.spark, (partial(self._write, write) for write in batch.writes)
        )

    def _next_version(self) -> int:
        return len(self._runs) + 1

    def _parts(self) -> list[Part]:
        with self._turn:
            while (
                commit_json := self._state.read(_commit_file(self._next_version()))
            ) is not None:
                commit = json.loads(commit_json)
                if commit["data_dir"] != self._opening_path:
                    raise ValueError(
                        f"{self.state_dir} holds the changes to {commit['data_dir']}"
                    )
                self._runs[commit["run_id"]] = [
                    Part(**part) for part in commit["parts"]
                ]
            return [part for parts in self._runs.values() for part in parts]

    def _commit(self, run_id: str, version: int, parts: list[Part]) -> None:
        commit = {
            "run_id": run_id,
            "data_dir": self._opening_path,
            "parts": [dataclasses.asdict(part) for part in parts],
        }
        try:
            self._state.create(_commit_file(version), json.dumps(commit, indent=1))
        except FileExistsError as exc:
            raise ConcurrentRunError(
                f"run {run_id} was overtaken; start it again"
            ) from exc
        self._runs[run_id] = parts
        log.info(
            "Committed run %s with %d writes to %s", run_id, len(parts), self.state_dir
        )

    def _write(self, write: Write) -> Part:
        version = self._next_version()
        fingerprint = write.fingerprint
        path_prefix = f"{write.table}/{version:010d}-{write.mode}"
        success_marker = f"{path_prefix}-{fingerprint}.finished"
        if fingerprint and (existing_path := self._state.read(success_marker)):
            log.info("Keeping %s from an interrupted attempt", existing_path)
            return Part(write.table, write.mode, existing_path)
        path = f"{path_prefix}-{uuid.uuid4().hex}"
        df = write.stored_rows().withColumn("_version", F.lit(version))
        df.write.parquet(f"{self.state_dir}/{path}")
        if fingerprint:
            self._state.create(success_marker, path)
        return Part(write.table, write.mode, path)

    def _scan(self, parts: list[Part], name: str, modes: tuple[Mode, ...]) -> DataFrame:
        paths = [
            f"{self.state_dir}/{p.path}"
            for p in parts
            if p.table == name and p.mode in modes
        ]
        if not paths:
            return empty_table(self.spark, name).withColumn("_version", F.lit(0))
        return self.spark.read.schema(f"{TABLES[name].ddl}, _version int").parquet(
            *paths
        )

    def _written(self, parts: list[Part], name: str) -> DataFrame:
        return self._scan(parts, name, ADDITIVE_MODES).drop("_version")

    def _current(
        self, base_tables: Tables, parts: list[Part], name: str, key="", key_filter=None
    ) -> DataFrame:
        parts = _active_parts(parts, name)
        if not parts:
            return read_filtered(base_tables, name, key, key_filter)
        df = apply_key_filter(self._scan(parts, name, ADDITIVE_MODES), key, key_filter)
        if parts[0].mode != "replace":
            df = (
                read_filtered(base_tables, name, key, key_filter)
                .withColumn("_version", F.lit(0))
                .unionByName(df)
            )
        if any(part.mode in SUPERSEDING_MODES for part in parts):
            # Filter changes only on key or fixed columns, which must match the superseded row.
            # Keep changes where that column is null, since they may not have specified it.
            changes_df = self._scan(parts, name, SUPERSEDING_MODES)
            if key_filter and key in TABLES[name].key + TABLES[name].fixed:
                changes_df = key_filter(changes_df, key).union(
                    changes_df.filter(F.isnull(key))
                )
            key_conditions = [
                df[column] == changes_df[column] for column in TABLES[name].key
            ]
            df = df.join(
                changes_df,
                [*key_conditions, df["_version"] < changes_df["_version"]],
                "left_anti",
            )
        return df.drop("_version")


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables in a data directory, or the latest snapshot if ``path`` is a warehouse state directory."""
    first_commit = Folder(spark, path).read(_commit_file(1))
    if first_commit is None:
        return read_tables(spark, path)
    return Warehouse(spark, json.loads(first_commit)["data_dir"], path).tables()


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _active_parts(parts: list[Part], name: str) -> list[Part]:
    """Return a table's parts starting from its latest ``replace``, or all of them if there is none."""
    table_parts = [part for part in parts if part.table == name]
    return table_parts[
        max(
            (index for index, part in enumerate(table_parts) if part.mode == "replace"),
            default=0,
        ) :
    ]
