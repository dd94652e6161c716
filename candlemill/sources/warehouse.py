"""Parquet tables in one location, updated by writing new folders and then committing a manifest.

::

    <location>/daily_prices/<write>/month=202506/part-*.parquet
    <location>/_releases/0000001/042.json    manifest of each table's folders as of release 1042
    <location>/stocks.parquet                a plain export, read until a release replaces it

A job that fails before committing leaves every table unchanged, and a job may read the table it
overwrites. This module never deletes data; ``Warehouse.unused_folders`` lists what a retention job
can remove. Each location supports one writer process at a time.
"""

from __future__ import annotations

import dataclasses
import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import utc_now
from candlemill.session import is_broadcastable, is_deterministic
from candlemill.sources.folders import Folder
from candlemill.tables import Table

# Streams in the same process may write to different tables in the same location.
_PUBLISH_LOCK = threading.Lock()
# Maps each session to the location it subscribes to and the callback to run on commit.
_PUBLISH_LISTENERS: WeakKeyDictionary[SparkSession, tuple[str, Callable]] = (
    WeakKeyDictionary()
)
# Parquet v2 pages delta-encode ids, timestamps and decimals, which greatly reduces their size.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class ConcurrentWriteError(RuntimeError):
    """Another job changed a table after this one had read it."""


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table with its declared schema from a warehouse or a folder of plain exports."""
    return Warehouse(spark, location).read(table)


def read_tables(
    spark: SparkSession, location: str, *tables: Table, since: date | None = None
) -> list[DataFrame]:
    """Read several tables from one consistent snapshot. See ``Warehouse.read`` for ``since``."""
    warehouse = Warehouse(spark, location)
    return [warehouse.read(table, since) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    null_columns = [
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)


class Warehouse:
    """A snapshot of a location's tables, as of this instance's creation or its latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._state = self._latest_state()

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._state["tables"] or bool(self._entries(table.name))

    def folders(self, name: str) -> list[str]:
        """Return the paths that make up a table or a set of text files."""
        return [self.root.path(entry) for entry in self._entries(name)]

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        """Read a table that must exist. Declared columns missing from its files are null.

        Args:
            since: Earliest date the caller needs. Partitions for earlier months are pruned.
        """
        entries = self._entries(table.name)
        if not entries and not self.holds(table):
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.root.location}."
            )
        if since:
            min_month = since.year * 100 + since.month
            entries = [
                entry
                for entry in entries
                if (_parse_partition_value(entry, "month") or min_month) >= min_month
            ]
        return self._scan(table, entries)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return self._scan(table, self._entries(table.name))

    def read_around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that ``rows`` would be written to."""
        entries = self._entries(table.name)
        if len({_get_partition_value(table, entry) for entry in entries}) > 1:
            entries = _prune_partitions(
                table, entries, _collect_partition_values(rows, table)
            )
        return self._scan(table, entries)

    def mark(self, name: str) -> Any:
        """Return the latest progress marker committed under ``name``, or None."""
        return self._state["marks"].get(name)

    def follow(
        self, callback: Callable[[Warehouse, Collection[str]], None] | None
    ) -> None:
        """Call ``callback`` with the changed table names whenever this process commits here.

        A session subscribes to one location at a time. Pass None to unsubscribe.
        """
        _PUBLISH_LISTENERS.pop(self.spark, None)
        if callback:
            _PUBLISH_LISTENERS[self.spark] = self.root.location, callback

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders. Call this only while no job is writing."""
        used = {
            entry for entries in self._state["tables"].values() for entry in entries
        }
        used_ancestors = {
            str(parent) for entry in used for parent in PurePosixPath(entry).parents
        }
        unused = []
        candidates = self.root.matching("*/write-*")
        while candidates:
            name = candidates.pop()
            if name in used_ancestors:
                candidates += self.root.matching(f"{name}/*=*")
            elif name not in used:
                unused.append(self.root.path(name))
        return sorted(unused)

    @contextmanager
    def release(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without error."""
        transaction = Transaction(self)
        yield transaction
        with _PUBLISH_LOCK:
            self._publish(transaction)
        for session, (location, callback) in list(_PUBLISH_LISTENERS.items()):
            if location == self.root.location:
                callback(Warehouse(session, location), transaction.tables.keys())

    def _publish(self, transaction: Transaction) -> None:
        latest = self._latest_state()
        for name in transaction.tables:
            if latest["tables"].get(name) != self._state["tables"].get(name):
                raise ConcurrentWriteError(
                    f"Another job changed {name}; run this one again."
                )
        state = {
            "number": latest["number"] + 1,
            "tables": {**latest["tables"], **transaction.tables},
            "marks": {**latest["marks"], **transaction.marks},
        }
        thousands, remainder = divmod(state["number"], 1000)
        name = f"_releases/{thousands:07d}/{remainder:03d}.json"
        self.root.write_text(name, json.dumps(state, indent=1))
        self._state = state

    def _latest_state(self) -> dict[str, Any]:
        """Read the latest manifest, listing at most 1,000. Legacy manifests are not in subfolders."""
        for folder in self.root.matching("_releases/" + "[0-9]" * 7)[::-1] + [
            "_releases"
        ]:
            if name := self.root.last_matching(f"{folder}/*.json"):
                return json.loads(self.root.read_text(name))
        return {"number": 0, "tables": {}, "marks": {}}

    def _entries(self, name: str) -> list[str]:
        if name in self._state["tables"]:
            return self._state["tables"][name]
        export = f"{name}.parquet"
        return [export] if self.root.exists(export) else []

    def _scan(self, table: Table, entries: Sequence[str]) -> DataFrame:
        if not entries:
            return empty_table(self.spark, table)
        return self.spark.read.schema(table.ddl).parquet(*map(self.root.path, entries))


@dataclasses.dataclass(frozen=True)
class TableSlice:
    """A subset of a table's folders."""

    warehouse: Warehouse
    table: Table
    entries: list[str]

    def read(self) -> DataFrame:
        """Read the rows in this slice, even if they are not yet committed."""
        return self.warehouse._scan(self.table, self.entries)


class MergeResult(NamedTuple):
    """The upserted rows, including any extra source columns, and the table's unchanged rows."""

    changed: TableSlice
    unchanged: TableSlice


class Transaction:
    """Warehouse changes that are written eagerly but only become visible on commit.

    Calls for different tables may run in different threads.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables: dict[str, list[str]] = {}
        self.marks: dict[str, Any] = {}
        self.grown: set[Table] = set()

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return self.warehouse._scan(table, self._entries(table))

    def is_filed(self, table: Table) -> bool:
        """Return whether the table has partitions. Without them, a merge rewrites the whole table."""
        return any(
            _get_partition_value(table, entry) is not None
            for entry in self._entries(table)
        )

    def replace(self, table: Table, rows: DataFrame) -> TableSlice:
        """Overwrite the table with ``rows``."""
        written = self._write(table, rows)
        self.tables[table.name] = written.entries
        return written

    def append(
        self, table: Table, rows: DataFrame, instead_of: TableSlice | None = None
    ) -> TableSlice:
        """Append ``rows`` to the table, replacing the ``instead_of`` slice if given."""
        written = self._write(table, rows)
        superseded = instead_of.entries if instead_of else ()
        retained = [entry for entry in self._entries(table) if entry not in superseded]
        self.tables[table.name] = retained + written.entries
        self.grown.add(table)
        return written

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        removing: DataFrame | None = None,
    ) -> MergeResult:
        """Upsert ``rows`` into the table by ``key``.

        At most the partitions that ``rows`` belong to are rewritten, so a key must never change
        partition. Large partitions that only receive inserts are not rewritten.

        Args:
            removing: Rows whose keys are deleted from the table.
        """
        existing = self._entries(table)
        extended_table = dataclasses.replace(
            table, columns={**dict(rows.dtypes), **table.columns}
        )
        written = self._write(extended_table, rows)
        partition_values = {
            _get_partition_value(table, entry) for entry in written.entries
        }
        keys = written.read().select(*key)
        if removing is not None:
            partition_values.update(
                _collect_partition_values(removing, table) if table.filed_by else [None]
            )
            keys = keys.union(removing.select(*key))
        affected = _prune_partitions(table, existing, partition_values)
        is_partitioned = any(
            _get_partition_value(table, entry) is not None for entry in affected
        )
        if is_partitioned and not is_broadcastable(
            stored_rows := self.warehouse._scan(table, affected)
        ):
            matched_rows = stored_rows.join(keys, list(key), "left_semi")
            affected = _prune_partitions(
                table, affected, _collect_partition_values(matched_rows, table)
            )

        retained = [entry for entry in existing if entry not in affected]
        if affected:
            unmatched_rows = self.warehouse._scan(table, affected).join(
                keys, list(key), "left_anti"
            )
            retained += self._write(table, unmatched_rows).entries
        self.tables[table.name] = retained + written.entries
        self.grown.add(table)
        return MergeResult(written, TableSlice(self.warehouse, table, retained))

    def split(
        self,
        rows: DataFrame,
        set_aside: Column,
        table: Table,
        quarantine: Table,
        append_to: Collection[Table] = (),
    ) -> tuple[TableSlice, TableSlice]:
        """Route each row to ``table`` or ``quarantine`` in a single pass over an expensive input.

        Each table is overwritten unless listed in ``append_to``. Rows are not shuffled, so call
        ``rebalance_by_partition`` first if the input spans many tasks and months.
        """
        routed = rows.select(
            *{**table.columns, **quarantine.columns}, set_aside.alias("aside")
        )
        folder = self._save(table, routed, ["aside"], filed=~F.col("aside"))

        def register_output(target: Table, flag_value: str) -> TableSlice:
            entries = self._written(table, f"{folder}/aside={flag_value}")
            existing = self._entries(target) if target in append_to else []
            self.tables[target.name] = existing + entries
            return TableSlice(self.warehouse, target, entries)

        self.grown.update(append_to)
        return register_output(table, "false"), register_output(quarantine, "true")

    def include(self, table: Table, child: Table) -> None:
        """Point ``table`` at the current folders of ``child`` instead of earlier ones (zero-copy)."""
        own_entries = [
            entry
            for entry in self._entries(table)
            if not entry.startswith(f"{child.name}/")
        ]
        self.tables[table.name] = own_entries + self._entries(child)
        self.marks[f"{child.name} is part of"] = table.name

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact each partition, or unpartitioned table, with more than ``max_folders`` folders."""
        existing = self._entries(table)
        # Folders added by ``include`` are compacted with the table that owns them.
        child_names = [
            name for name in self._names() if self._whole_of(name) == table.name
        ]
        own_entries = [
            entry for entry in existing if entry.partition("/")[0] not in child_names
        ]
        counts = Counter(_get_partition_value(table, entry) for entry in own_entries)
        fragmented = [
            entry
            for entry in own_entries
            if counts[_get_partition_value(table, entry)] > max_folders
        ]
        if fragmented:
            rows = self.warehouse._scan(table, fragmented)
            compacted = rows if table.filed_by else rows.hint("rebalance")
            self.append(
                table,
                compacted,
                instead_of=TableSlice(self.warehouse, table, fragmented),
            )
            if parent_name := self._whole_of(table.name):
                self.include(dataclasses.replace(table, name=parent_name), table)

    def link(self, table: Table, source: Warehouse) -> None:
        """Shallow-clone the table from another warehouse, without copying its files.

        The source does not track the clone and may list shared folders as unused once superseded.
        """
        self.tables[table.name] = source.folders(table.name)

    def replace_files(self, name: str) -> str:
        """Return a new output path whose contents replace the files registered under ``name``."""
        folder = _new_write_path(name)
        self.tables[name] = [folder]
        return self.warehouse.root.path(folder)

    def _names(self) -> set[str]:
        return {*self.tables, *self.warehouse._state["tables"]}

    def _whole_of(self, name: str) -> str | None:
        marker_key = f"{name} is part of"
        return self.marks.get(marker_key) or self.warehouse.mark(marker_key)

    def _entries(self, table: Table) -> list[str]:
        if table.name in self.tables:
            return self.tables[table.name]
        return self.warehouse._entries(table.name)

    def _write(self, table: Table, rows: DataFrame) -> TableSlice:
        rows = rows.selectExpr(*table.casts)
        # Never shuffle rows with generated ids: a retried task could assign them differently.
        if table.filed_by and not table.sorted_by and is_deterministic(rows):
            rows = rebalance_by_partition(rows, table.filed_by)
        return TableSlice(
            self.warehouse, table, self._written(table, self._save(table, rows, []))
        )

    def _save(
        self,
        table: Table,
        rows: DataFrame,
        partition_columns: list[str],
        filed: Column | None = None,
    ) -> str:
        if table.filed_by:
            column = table.filed_by[0]
            partition_expr = F.expr(table.filed_by[1])
            partition_columns = [*partition_columns, column]
            rows = rows.withColumn(
                column,
                partition_expr if filed is None else F.when(filed, partition_expr),
            )
        if table.sorted_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sorted_by)
        folder = _new_write_path(table.name)
        writer = rows.write.options(**_PARQUET_OPTIONS).partitionBy(partition_columns)
        writer.parquet(self.warehouse.root.path(folder))
        return folder

    def _written(self, table: Table, folder: str) -> list[str]:
        partition_glob = f"/{table.filed_by[0]}=*" if table.filed_by else ""
        return self.warehouse.root.matching(folder + partition_glob)


def rebalance_by_partition(rows: DataFrame, filed_by: tuple[str, str]) -> DataFrame:
    """Rebalance rows by output partition, splitting large ones, so no task writes to all of them."""
    with_partition = rows.withColumn("_folder", F.expr(filed_by[1]))
    return with_partition.hint("rebalance", "_folder").drop("_folder")


def _new_write_path(name: str) -> str:
    return f"{name}/write-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _parse_partition_value(entry: str, partition_column: str) -> int | None:
    name, _, value = entry.rpartition("/")[2].partition("=")
    return int(value) if name == partition_column and value.isdigit() else None


def _get_partition_value(table: Table, entry: str) -> int | None:
    return _parse_partition_value(entry, table.filed_by[0]) if table.filed_by else None


def _collect_partition_values(rows: DataFrame, table: Table) -> list[int]:
    return rows.agg(F.collect_set(F.expr(table.filed_by[1]))).first()[0]


def _prune_partitions(
    table: Table, entries: Sequence[str], partition_values: Collection[int | None]
) -> list[str]:
    """Keep matching partitions, plus unpartitioned folders, which may hold any partition's rows."""
    selected_values = {None, *partition_values} if partition_values else set()
    return [
        entry
        for entry in entries
        if _get_partition_value(table, entry) in selected_values
    ]
