"""A folder of Parquet tables with atomic multi-table commits.

Parquet has no ``MERGE`` or transactions, so Spark writes every change to a new folder, and a small
commit file then lists the folders that make up each table. Readers use the latest commit: a job
that fails before committing changes nothing, and a merge rewrites only the folders with superseded rows.
A warehouse supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calltally.errors import TableNotFoundError
from calltally.frames import create_empty_df
from calltally.operators.constraints import Constraint
from calltally.session import run_in_parallel
from calltally.storage import catalog
from calltally.storage.files import Location
from calltally.storage.scratch import scratch_folder

# Partition column (and folder level) that identifies each write to a table.
WRITE_ID = "_write"

# Optional flag column for writes to a partitioned table; it is not persisted. Flagged rows go to separate folders so
# that they can be read and replaced independently of the other rows.
ISOLATED = "_apart"
_ISOLATED_SUFFIX = "-apart"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``columns`` is a DDL schema; if omitted, the schema of the written DataFrame is used.

    ``rebalance`` shuffles rows by partition before a write, splitting large partitions and coalescing small
    ones, to avoid every task opening a file in every partition.
    """

    name: str
    columns: str | None = None
    partition: str | None = None
    rebalance: bool = False
    constraints: Sequence[Constraint] = ()


@dataclass
class _StoredTable:
    """A table's schema and its folders by partition value. Unpartitioned tables use the key ''."""

    columns: str
    partition: str | None
    folders: dict[str, list[str]] = field(default_factory=dict)
    figures: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Drop partitions with no folders. Commits that predate append support store a single folder, not a list.
        self.folders = {
            value: [paths] if isinstance(paths, str) else paths
            for value, paths in self.folders.items()
            if paths
        }


class Snapshot:
    """The tables and progress markers as of one commit, unaffected by later commits."""

    def __init__(self, root: Location, number: int):
        self.spark = root.spark
        self._root = root
        self._number = number
        state = json.loads(_commit_file(root, number).read_text()) if number else {}
        self._tables = {
            name: _StoredTable(**metadata)
            for name, metadata in state.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = state.get("marks", {})

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(self._tables[table.name].folders) if self.has(table) else []

    def figures(self, table: Table) -> dict[str, int]:
        """Return the statistics recorded by the table's last writer, avoiding a table scan."""
        return self._stored(table.name).figures

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        return self.read_with_origin(table, partitions).drop(WRITE_ID)

    def read_with_origin(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, with a ``WRITE_ID`` column identifying the write that stored each row."""
        folders = self._stored(table.name).folders
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return self.read_folders(
            table, [folder for value in sorted(selected) for folder in folders[value]]
        )

    def read_apart(self, table: Table) -> DataFrame:
        """Like :meth:`read_with_origin`, but only for rows written with the ``ISOLATED`` flag."""
        folders = chain(*self._stored(table.name).folders.values())
        return self.read_folders(
            table,
            [path for path in folders if path.split("/")[0].endswith(_ISOLATED_SUFFIX)],
        )

    def folders(
        self, table: Table, partition_writes: Collection[tuple[str | None, str]]
    ) -> list[str]:
        """Return the folders for the given (partition value, write ID) pairs."""
        folders = self._stored(table.name).folders
        return [
            folder
            for value, write_id in partition_writes
            for folder in folders[value or _NULL_PARTITION]
            if folder.startswith(f"{WRITE_ID}={write_id}/")
        ]

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        base_path = f"{self._root.path}/{table.name}"
        schema = StructType.fromDDL(
            f"{self._stored(table.name).columns}, {WRITE_ID} string"
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{base_path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _stored(self, name: str) -> _StoredTable:
        if name not in self._tables:
            raise TableNotFoundError(f"{self._root.path} has no table {name}")
        return self._tables[name]


class Transaction(Snapshot):
    """A set of changes committed atomically. It reads its own writes; different tables may be written in parallel."""

    def __init__(self, root: Location, number: int, now: Column):
        super().__init__(root, number)
        self.now = now
        self.changed: set[str] = set()

    def truncate(self, *tables: Table) -> None:
        """Truncate the tables, creating them if needed. Each must have a declared schema."""
        for table in tables:
            self._define(table, table.columns, {})

    def create_if_absent(self, *tables: Table) -> None:
        self.truncate(*[table for table in tables if not self.has(table)])

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table or, if ``partitions`` is given, those partitions and any others in ``df``."""
        retained_folders = {}
        if partitions is not None and self.has(table):
            folders = self._tables[table.name].folders
            retained_folders = {
                value: folders[value] for value in folders.keys() - set(partitions)
            }
        columns_ddl, new_folders = self._write(table, df)
        self._define(table, columns_ddl, retained_folders | new_folders)

    def replace_and_record(
        self, table: Table, df: DataFrame, aggregates: Sequence[Column]
    ) -> None:
        """Overwrite the table and :meth:`record` the named aggregates, which are observed during the write."""
        observation = Observation()
        # Observe after the last shuffle so that retried tasks do not double-count rows.
        self._define(
            table,
            *self._save(
                table, _prepare_for_write(table, df).observe(observation, *aggregates)
            ),
        )
        self.record(table, observation.get)

    def append(
        self,
        table: Table,
        df: DataFrame,
        replaced_folders: Collection[str] = (),
        clustered: bool = False,
    ) -> None:
        """Append rows without modifying existing files, and remove ``replaced_folders`` from the table's metadata.

        Set ``clustered`` to skip rebalancing when each task's rows already span only a few partitions.
        """
        existing = self._tables[table.name].folders if self.has(table) else {}
        dropped = set(replaced_folders)
        columns_ddl, folders = self._write(table, df, clustered)
        for value, old_folders in existing.items():
            folders[value] = [
                folder for folder in old_folders if folder not in dropped
            ] + folders.get(value, [])
        self._define(table, columns_ddl, folders)

    def compact(self, table: Table, max_folders: int) -> None:
        """Compact each partition that has more than ``max_folders`` folders into a single folder."""
        metadata = self._stored(table.name)
        if fragmented := [
            value
            for value, folders in metadata.folders.items()
            if len(folders) > max_folders
        ]:
            self.replace(table, self.read(table, fragmented), fragmented)
            self.record(table, metadata.figures)

    def record(self, table: Table, stats: Mapping[str, int]) -> None:
        """Record table statistics, which are retained until the table is next written."""
        self._stored(table.name).figures = dict(stats)

    def replace_all(
        self,
        tables: Mapping[Table, DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Run :meth:`replace` for several tables in parallel."""
        run_in_parallel(
            self.spark,
            *[
                partial(self.replace, table, df, partitions)
                for table, df in tables.items()
            ],
        )

    def add_batch(self, tables: Mapping[Table, DataFrame], batch_id: str) -> None:
        """Write each DataFrame to its table's ``batch_id`` partition. Replaying a batch is idempotent."""
        if not batch_id:
            raise ValueError("A batch needs a name.")
        batch_dfs = {
            table: df.withColumn(table.partition, F.lit(batch_id))
            for table, df in tables.items()
        }
        self.replace_all(batch_dfs, [batch_id])

    def _define(
        self, table: Table, columns_ddl: str, folders: dict[str, list[str]]
    ) -> None:
        self._tables[table.name] = _StoredTable(columns_ddl, table.partition, folders)
        self.changed.add(table.name)

    def _write(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> tuple[str, dict[str, list[str]]]:
        """Write ``df`` to new folders and return its DDL schema and those folders by partition value."""
        return self._save(table, _prepare_for_write(table, df, clustered))

    def _save(self, table: Table, df: DataFrame) -> tuple[str, dict[str, list[str]]]:
        table_dir = self._root / table.name
        write_id = f"{self._number + 1}-{uuid4().hex[:12]}"
        write_dirs = [f"{WRITE_ID}={write_id}"]
        isolation_columns = _isolation_columns(table, df)
        if isolation_columns:
            write_dirs.append(write_dirs[0] + _ISOLATED_SUFFIX)
            tagged_df = df.withColumn(
                WRITE_ID,
                F.when(F.col(ISOLATED), write_id + _ISOLATED_SUFFIX).otherwise(
                    write_id
                ),
            )
            tagged_df.drop(ISOLATED).write.parquet(
                table_dir.path, mode="append", partitionBy=[WRITE_ID, table.partition]
            )
        else:
            df.write.parquet(
                (table_dir / write_dirs[0]).path, partitionBy=table.partition
            )
        folders = {"": write_dirs}
        if table.partition:
            prefix, folders = f"{table.partition}=", {}
            partition_dirs = [
                (name, child)
                for name in write_dirs
                for child in (table_dir / name).children()
                if child.startswith(prefix)
            ]
            for name, child in partition_dirs:
                folders.setdefault(unquote(child.removeprefix(prefix)), []).append(
                    f"{name}/{child}"
                )
        return (
            ", ".join(
                f"`{column}` {data_type}"
                for column, data_type in df.dtypes
                if column not in isolation_columns
            ),
            folders,
        )

    def _commit(self) -> None:
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        state = {"number": self._number + 1, "tables": tables, "marks": self.marks}
        _commit_file(self._root, state["number"]).create_text(json.dumps(state))


class Warehouse:
    """The tables under ``root``. If ``schema`` is set, each commit also registers its tables in the Spark catalog.

    ``clock`` is the load timestamp applied to rows, and defaults to the time of the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        clock: Column | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = schema
        self._clock = F.localtimestamp() if clock is None else clock
        self._registered: dict[str, _StoredTable] = {}
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in shared scratch space that is deleted when the application exits."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            f"calls_{uuid4().hex[:12]}" if in_catalog else None,
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self.root, self._newest_commit())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return transaction.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on success. Raises ``FileExistsError`` if another job committed first."""
        transaction = Transaction(self.root, self._newest_commit(), self._clock)
        yield transaction
        transaction._commit()
        self._register(transaction, transaction.changed)

    def register_tables(self, *tables: Table) -> None:
        """Register the latest commit's tables (all by default) in the catalog, for a new session or restarted job."""
        snapshot = self.snapshot()
        self._register(snapshot, [table.name for table in tables] or snapshot._tables)

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by the latest commit. Safe to delete while no job or older reader is running."""
        tables = self.snapshot()._tables
        referenced = {
            f"{name}/{folder}"
            for name, metadata in tables.items()
            for folder in chain(*metadata.folders.values())
        }
        existing = []
        for table in self.root.children():
            for write_dir in (
                child
                for child in (self.root / table).children()
                if child.startswith(f"{WRITE_ID}=")
            ):
                partitions = [
                    f"/{child}"
                    for child in (self.root / table / write_dir).children()
                    if "=" in child
                ]
                existing += [
                    f"{table}/{write_dir}{partition}"
                    for partition in partitions or [""]
                ]
        return [
            f"{self.root.path}/{folder}"
            for folder in existing
            if folder not in referenced
        ]

    def _newest_commit(self) -> int:
        """Return the latest commit number. List the commits once, then probe only for subsequent numbers."""
        if not self._last_seen and (
            latest_file := self.root.last_match("_commits/*.json")
        ):
            self._last_seen = int(
                latest_file.path.rpartition("/")[2].removesuffix(".json")
            )
        number = self._last_seen
        while _commit_file(self.root, number + 1).exists():
            number += 1
        self._last_seen = number
        return number

    def _register(self, snapshot: Snapshot, names: Collection[str]) -> None:
        stale_names = [
            name
            for name in sorted(names)
            if self._registered.get(name) != snapshot._stored(name)
        ]
        if self.schema is None or not stale_names:
            return
        catalog.create_schema(self.spark, self.schema, f"{self.root.path}/_catalog")
        for name in stale_names:
            metadata, location = (
                snapshot._stored(name),
                (self.root / f"_catalog/{name}").create_folder(),
            )
            partition_keys = [key for key in (metadata.partition, WRITE_ID) if key]
            folders = {
                f"{self.root.path}/{name}/{folder}": dict(
                    unquote(part).split("=", 1) for part in folder.split("/")
                )
                for folder in chain(*metadata.folders.values())
            }
            catalog.register_table(
                self.spark,
                self.schema,
                name,
                metadata.columns,
                partition_keys,
                location.path,
                folders,
            )
            self._registered[name] = metadata


def _isolation_columns(table: Table, df: DataFrame) -> list[str]:
    return [ISOLATED] if table.partition and ISOLATED in df.columns else []


def _prepare_for_write(
    table: Table, df: DataFrame, clustered: bool = False
) -> DataFrame:
    """Cast ``df`` to the table's declared schema, if any, and rebalance it across write tasks if needed."""
    if table.columns:
        cast_columns = [
            F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(table.columns)
        ]
        df = df.select(*cast_columns, *_isolation_columns(table, df))
    return (
        df.hint("rebalance", table.partition)
        if table.rebalance and not clustered
        else df
    )


def _commit_file(root: Location, number: int) -> Location:
    return root / f"_commits/{number:012d}.json"
