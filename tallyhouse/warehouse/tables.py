"""Create, replace, append to, publish, clone, rename and drop tables.

A failed overwrite of plain Parquet loses the existing data. To make writes atomic, each one goes
to a new directory before the table's view is repointed. Readers see either the old data or the
new, and an interrupted run needs no recovery. A table should have only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import hashlib
import logging
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tallyhouse import folders, scratch
from tallyhouse.folders import OwnedFolder
from tallyhouse.warehouse.columns import conform_to_schema
from tallyhouse.warehouse.compaction import (
    TARGET_FILE_BYTES,
    CompactionResult,
    select_parts_to_compact,
)
from tallyhouse.warehouse.errors import (
    ConcurrentChangeError,
    EmptyResultError,
    TableExistsError,
    TableMissingError,
)
from tallyhouse.warehouse.ownership import claim_root
from tallyhouse.warehouse.snapshots import (
    TableLayout,
    Part,
    Snapshot,
    list_parts,
    list_snapshots,
    quoted,
    get_current_snapshot_name,
)

log = logging.getLogger(__name__)

# Table properties that track a snapshot's predecessor and its committed batches.
_PREVIOUS_SNAPSHOT_PROPERTY = "tallyhouse.previous"
_BATCH_PROPERTY_PREFIX = "tallyhouse.batch."


class Batch(NamedTuple):
    """An idempotency key (writer and batch label) for a batch that may be redelivered."""

    writer: str
    label: str
    in_order: bool = False
    """If True, only the writer's latest batch can be replayed, so earlier ones are not tracked."""


class Warehouse:
    """A catalog database whose table data is stored under a dedicated ``root`` directory."""

    def __init__(self, spark: SparkSession, database: str, root: str) -> None:
        self.spark = spark
        self.database = _validate_name(database)
        self.root = folders.qualify_path(spark, root)
        claim_root(spark, self.database, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a scratch directory for testing a load."""
        return cls(
            spark,
            f"tallyhouse_{uuid.uuid4().hex}",
            scratch.create_scratch_dir(spark, "warehouse"),
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self, _validate_name(name))

    def unused_folders(self) -> list[str]:
        """List orphaned directories left by expired snapshots and interrupted runs.

        The library never deletes them. Pass them to a retention job while no load is running.
        """
        referenced_dirs = {
            part.folder.rpartition("/")[2]
            for snapshot_name in list_snapshots(self.spark, self.database)
            for part in list_parts(self.spark, snapshot_name)
        }
        data_dirs = filter(
            OwnedFolder.could_have_made, folders.list_subfolders(self.spark, self.root)
        )
        return [
            f"{self.root}/{name}" for name in data_dirs if name not in referenced_dirs
        ]


@dataclass(frozen=True)
class Table:
    """A handle to a warehouse table, queryable in SQL as ``database.name``.

    Write methods return the table so that ``read`` can be chained.
    """

    warehouse: Warehouse
    name: str
    batch: Batch | None = None

    @property
    def spark(self) -> SparkSession:
        """The warehouse's SparkSession."""
        return self.warehouse.spark

    @property
    def full_name(self) -> str:
        """The database-qualified table name, quoted for use in SQL."""
        return f"{quoted(self.warehouse.database)}.{quoted(self.name)}"

    def companion(self, suffix: str) -> Table:
        """Return the auxiliary table ``<name>_<suffix>``, such as a quarantine or state table."""
        return self.warehouse.table(f"{self.name}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name)

    def read(self, bookkeeping: bool = False) -> DataFrame:
        """Read the current snapshot. The result stays readable through one subsequent commit.

        Set ``bookkeeping`` to include the internal columns that the view excludes.
        """
        return (
            self._current().read(self.spark)
            if bookkeeping
            else self.spark.table(self.full_name)
        )

    def once(self, batch: Batch) -> Table:
        """Return a handle that records ``batch`` on its next write and skips any later writes.

        The batch is recorded in the same commit as the data, which makes retries idempotent.
        """
        return dataclasses.replace(self, batch=batch)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been committed to this table."""
        return _is_batch_applied(self._current_if_any(), batch)

    def declare(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        """Create an empty table if it does not exist. This does not record a batch."""
        if not self.exists():
            self._switch(None, TableLayout(_parse_schema(schema), partition_by), [])
        return self

    def attach(self, path: str, schema: StructType | str) -> Table:
        """Create the table from existing Parquet data. The source files are never modified.

        A flat directory is registered in place. A single file or nested directories are copied,
        because a catalog partition pointing to them would not read their rows.
        """
        self._require_free()
        layout = TableLayout(_parse_schema(schema))
        if not folders.is_flat_folder(self.spark, path):
            df = (
                self.spark.read.schema(layout.schema)
                .parquet(path)
                .select(layout.schema.names)
            )
            return self._commit(None, df, layout)
        self._switch(None, layout, [Part(folders.qualify_path(self.spark, path))])
        return self

    def create(self, df: DataFrame, partition_by: str | None = None) -> Table:
        """Create the table from ``df``; fail if it already exists."""
        self._require_free()
        return self._commit(None, df, TableLayout(df.schema, partition_by))

    def rebuild(self, df: DataFrame, partition_by: str | None = None) -> Table:
        """Create or replace the table with the data and schema of ``df``."""
        return self._commit(
            self._current_if_any(), df, TableLayout(df.schema, partition_by)
        )

    def publish(self, source: DataFrame | str) -> Table:
        """Create or replace the table from a DataFrame or SQL query; fail on an empty result."""
        if isinstance(source, str):
            # Wrap the SQL in a subquery so that it cannot run a command with side effects.
            source = self.spark.sql(f"SELECT * FROM (\n{source.strip().rstrip(';')}\n)")
        return self._commit(
            self._current_if_any(),
            source,
            TableLayout(source.schema),
            allow_empty=False,
        )

    def replace(self, df: DataFrame, unchanged: DataFrame | None = None) -> Table:
        """Overwrite all rows, preserving the table's schema and defaults. ``df`` may be empty.

        ``unchanged`` holds existing rows to retain. They are copied without a shuffle.
        """
        current = self._current()
        df = conform_to_schema(df, current.layout.schema)
        return self._commit(current, df, current.layout, copied=[unchanged])

    def append(self, df: DataFrame) -> Table:
        """Append ``df``, filling missing columns with the table's defaults."""
        return self.replace_partitions(df, [])

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[object],
        unchanged: DataFrame | None = None,
    ) -> Table:
        """Like ``replace``, but overwrite only the partitions in ``partition_values``.

        Other partitions keep their files, though small appends are compacted as they accumulate.
        """
        current = self._current()
        if partition_values and not current.layout.partition_by:
            raise ValueError(f"{self.full_name} is not partitioned")
        replaced_values = {_format_partition_value(value) for value in partition_values}
        retained_parts = [
            part
            for part in list_parts(self.spark, current.name)
            if part.value not in replaced_values
        ]
        parts_to_compact = (
            []
            if partition_values
            else select_parts_to_compact(retained_parts, self._size_of)
        )
        return self._commit(
            current,
            conform_to_schema(df, current.layout.schema),
            current.layout,
            kept=[part for part in retained_parts if part not in parts_to_compact],
            copied=[
                unchanged,
                (
                    current.read(self.spark, parts_to_compact)
                    if parts_to_compact
                    else None
                ),
            ],
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Atomically rewrite all rows, unchanged, into files of up to about ``file_bytes``."""
        current = self._current()
        df = current.read(self.spark)
        layout = current.layout
        files_before = len(df.inputFiles())
        n_partitions = (
            sum(map(self._size_of, list_parts(self.spark, current.name))) // file_bytes
            + 1
        )
        if layout.partition_by:
            row_id = monotonically_increasing_id()
            repartitioned_df = df.repartitionByRange(
                n_partitions, quoted(layout.partition_by), row_id
            )
        else:
            repartitioned_df = df.repartition(n_partitions)
        self._switch(current, layout, self._write(repartitioned_df, layout))
        return CompactionResult(files_before, len(self.read().inputFiles()))

    def clone(self, name: str, with_rows: bool = True) -> Table:
        """Create a zero-copy clone with the same schema, defaults and, if ``with_rows``, data."""
        current = self._current()
        clone = self.warehouse.table(name)
        clone._require_free()
        parts = list_parts(self.spark, current.name) if with_rows else []
        clone._switch(None, current.layout, parts)
        return clone

    def rename(self, name: str) -> Table:
        """Rename the table; fail without making changes if the target already exists."""
        renamed = self.warehouse.table(name)
        self._require_existing()
        renamed._require_free()
        self.spark.sql(f"ALTER VIEW {self.full_name} RENAME TO {renamed.full_name}")
        return renamed

    def drop(self, if_exists: bool = False) -> None:
        """Drop the table from the catalog. Its files remain; see ``Warehouse.unused_folders``."""
        if if_exists and not self.exists():
            return
        current = self._current()
        self.spark.sql(f"DROP VIEW {self.full_name}")
        self._forget(current.name)
        self._forget(current.properties.get(_PREVIOUS_SNAPSHOT_PROPERTY))

    def _commit(
        self,
        current: Snapshot | None,
        df: DataFrame,
        layout: TableLayout,
        kept: Sequence[Part] | None = None,
        copied: Sequence[DataFrame | None] = (),
        allow_empty: bool = True,
    ) -> Table:
        """Write ``df`` and ``copied``, then commit them with the ``kept`` parts as a snapshot."""
        if self.batch and _is_batch_applied(current, self.batch):
            log.info("%s has batch %s already", self.full_name, self.batch.label)
            return self
        if layout.partition_by:
            # Rebalance to produce full-sized files per partition and split skewed partitions.
            df = df.hint("rebalance", layout.partition_by)
        for copied_df in filter(None, copied):
            df = df.unionByName(copied_df)
        new_parts = self._write(df, layout, kept is not None or not allow_empty)
        if not new_parts and not allow_empty:
            raise EmptyResultError(f"The result for {self.full_name} has no rows")
        parts = [*(kept or []), *new_parts]
        self._switch(current, layout, parts, self.batch)
        log.info(
            "Committed %s: %d of %d parts are new",
            self.full_name,
            len(new_parts),
            len(parts),
        )
        return self

    def _write(
        self, df: DataFrame, layout: TableLayout, drop_empty: bool = False
    ) -> list[Part]:
        """Write ``df`` to a new directory, deleting it if the write fails or produces no parts."""
        output_dir = OwnedFolder(self.spark, self.warehouse.root, self.name)
        try:
            df.write.parquet(
                output_dir.path, mode="append", partitionBy=layout.partition_by
            )
        except Exception:
            output_dir.remove()
            raise
        if layout.partition_by:
            subdirs = folders.list_subfolders(self.spark, output_dir.path)
            parts = [
                Part(output_dir.path, subdir) for subdir in subdirs if "=" in subdir
            ]
        elif (
            drop_empty
            and self.spark.read.schema(df.schema).parquet(output_dir.path).isEmpty()
        ):
            parts = []
        else:
            parts = [Part(output_dir.path)]
        if not parts:
            output_dir.remove()
        return parts

    def _size_of(self, part: Part) -> int:
        return folders.size(self.spark, part.path)

    def _switch(
        self,
        current: Snapshot | None,
        layout: TableLayout,
        parts: Sequence[Part],
        batch: Batch | None = None,
    ) -> None:
        """Publish a snapshot of ``parts``, retaining the previous one for in-flight reads."""
        if (
            current
            and get_current_snapshot_name(self.spark, self.full_name) != current.name
        ):
            raise ConcurrentChangeError(
                f"{self.full_name} was changed by another writer"
            )
        properties = _next_properties(current, batch)
        snapshot = Snapshot.register(
            self.spark,
            self.warehouse.database,
            self.warehouse.root,
            layout,
            parts,
            properties,
        )
        if current:
            self.spark.sql(f"ALTER VIEW {self.full_name} AS {snapshot.select()}")
            self._forget(current.properties.get(_PREVIOUS_SNAPSHOT_PROPERTY))
        else:
            self.spark.sql(f"CREATE VIEW {self.full_name} AS {snapshot.select()}")

    def _forget(self, snapshot_name: str | None) -> None:
        """Drop a snapshot from the catalog. It is an external table, so its files remain."""
        if snapshot_name:
            self.spark.sql(f"DROP TABLE IF EXISTS {snapshot_name}")

    def _current_if_any(self) -> Snapshot | None:
        return Snapshot.behind(self.spark, self.full_name) if self.exists() else None

    def _current(self) -> Snapshot:
        self._require_existing()
        return Snapshot.behind(self.spark, self.full_name)

    def _require_existing(self) -> None:
        if not self.exists():
            raise TableMissingError(f"There is no table {self.full_name}")

    def _require_free(self) -> None:
        if self.exists():
            raise TableExistsError(f"{self.full_name} exists already")


def _next_properties(current: Snapshot | None, batch: Batch | None) -> dict[str, str]:
    """Build the table properties for the snapshot that replaces ``current``."""
    properties = {}
    if current:
        inherited = current.properties.items()
        properties = {
            key: label
            for key, label in inherited
            if key.startswith(_BATCH_PROPERTY_PREFIX)
        }
        properties[_PREVIOUS_SNAPSHOT_PROPERTY] = current.name
    if batch:
        properties.update([_batch_property(batch)])
    return properties


def _is_batch_applied(snapshot: Snapshot | None, batch: Batch) -> bool:
    return bool(snapshot) and _batch_property(batch) in snapshot.properties.items()


def _batch_property(batch: Batch) -> tuple[str, str]:
    """Return the table property key and value that mark a batch as committed."""
    if batch.in_order:
        return _BATCH_PROPERTY_PREFIX + batch.writer, batch.label
    # A digest fits any catalog's limits and avoids Spark's redaction of labels containing "token".
    digest = hashlib.sha256(repr((batch.writer, batch.label)).encode()).hexdigest()
    return _BATCH_PROPERTY_PREFIX + digest[:32], "applied"


def _format_partition_value(value: object) -> str | None:
    """Format a value as Spark does in partition directory names."""
    if isinstance(value, bool):
        return str(value).lower()
    return None if value in (None, "") else str(value)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name
