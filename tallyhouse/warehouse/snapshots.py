"""Catalog metadata for published tables.

A published table is a view over a *snapshot*: an external Parquet table whose partitions point to
immutable directories. A new snapshot can reuse most of the previous snapshot's directories, so
the cost of a change is limited to the rows it rewrites, and ``ALTER VIEW`` publishes it in a
single catalog update.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

# Prefix for internal columns used by load jobs. They are stored but excluded from the view.
BOOKKEEPING = "tallyhouse_"

_FOLDER_COLUMN = "_folder"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SNAPSHOT_NAME_PATTERN = "snapshot_[0-9a-f]{32}"
_VIEW_SOURCE_PATTERN = re.compile(rf" FROM (`\w+`\.{_SNAPSHOT_NAME_PATTERN})\Z")


class Part(NamedTuple):
    """Files from one write to one partition, in ``folder`` or a ``column=value`` subdirectory."""

    folder: str
    child: str = ""

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.child}".rstrip("/")

    @property
    def value(self) -> str | None:
        """The partition value as a string, or None for the null partition."""
        decoded = unquote(self.child.partition("=")[2])
        return None if decoded == _NULL_PARTITION else decoded


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, including column defaults, and its optional partition column."""

    schema: StructType
    partition_by: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """One version of a published table."""

    name: str
    layout: TableLayout
    properties: Mapping[str, str]

    @classmethod
    def behind(cls, spark: SparkSession, view: str) -> Snapshot:
        """Load the snapshot that ``view`` currently points to."""
        name = get_current_snapshot_name(spark, view)
        metadata = _describe_table(spark, name)
        partition_cols = set(metadata["partition_columns"]) - {_FOLDER_COLUMN}
        internal_cols = [
            col["name"]
            for col in metadata["columns"]
            if _is_internal_column(col["name"])
        ]
        fields = [
            *spark.table(view).schema,
            *(spark.table(name).schema[col] for col in internal_cols),
        ]
        layout = TableLayout(StructType(fields), next(iter(partition_cols), None))
        return cls(name, layout, metadata.get("table_properties", {}))

    @classmethod
    def register(
        cls,
        spark: SparkSession,
        database: str,
        location: str,
        layout: TableLayout,
        parts: Sequence[Part],
        properties: Mapping[str, str],
    ) -> Snapshot:
        """Register a new snapshot of ``parts`` in the catalog without publishing it to readers."""
        name = f"{quoted(database)}.snapshot_{uuid.uuid4().hex}"
        partition_cols_sql = ", ".join(
            map(quoted, filter(None, [_FOLDER_COLUMN, layout.partition_by]))
        )
        properties_sql = ", ".join(
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        )
        spark.sql(
            f"CREATE TABLE {name} ({layout.schema.toDDL()}, {_FOLDER_COLUMN} STRING) USING parquet "
            f"PARTITIONED BY ({partition_cols_sql}) LOCATION {sql_literal(location)} "
            + (f"TBLPROPERTIES ({properties_sql})" if properties_sql else "")
        )
        if parts:
            clauses = " ".join(_partition_clause(part, layout) for part in parts)
            spark.sql(f"ALTER TABLE {name} ADD {clauses}")
        return cls(name, layout, properties)

    def select(self) -> str:
        """Return the SELECT statement for a view over this snapshot, without internal columns."""
        visible_cols = (
            quoted(name)
            for name in self.layout.schema.names
            if not _is_internal_column(name)
        )
        return f"SELECT {', '.join(visible_cols)} FROM {self.name}"

    def read(
        self, spark: SparkSession, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read the given parts (all by default), including internal columns."""
        df = spark.table(self.name)
        if parts is not None:
            partition_cols = list(
                filter(None, [_FOLDER_COLUMN, self.layout.partition_by])
            )
            partition_schema = StructType([df.schema[name] for name in partition_cols])
            partition_keys = [
                [part.folder, part.value][: len(partition_cols)] for part in parts
            ]
            key_structs = [
                struct(*map(lit, key)).cast(partition_schema) for key in partition_keys
            ]
            df = df.filter(struct(*map(quoted, partition_cols)).isin(key_structs))
        return df.drop(_FOLDER_COLUMN)


def get_current_snapshot_name(spark: SparkSession, view: str) -> str:
    """Return the name of the snapshot that ``view`` currently points to."""
    match = _VIEW_SOURCE_PATTERN.search(
        _describe_table(spark, view).get("view_text", "")
    )
    if not match:
        raise ValueError(f"{view} was not published through a warehouse")
    return match[1]


def list_snapshots(spark: SparkSession, database: str) -> list[str]:
    """Return the qualified names of all snapshots in ``database``, including inactive ones."""
    tables = spark.sql(f"SHOW TABLES IN {quoted(database)} LIKE 'snapshot_*'").collect()
    names = (row.tableName for row in tables)
    return [
        f"{quoted(database)}.{name}"
        for name in names
        if re.fullmatch(_SNAPSHOT_NAME_PATTERN, name)
    ]


def list_parts(spark: SparkSession, snapshot_name: str) -> list[Part]:
    """Return the parts of a snapshot, one per catalog partition."""
    partitions = spark.sql(f"SHOW PARTITIONS {snapshot_name}").collect()
    # Row format: "_folder=<escaped path>" or "_folder=<escaped path>/<column>=<value>".
    path_segments = (
        row[0].removeprefix(f"{_FOLDER_COLUMN}=").split("/") for row in partitions
    )
    return [Part(unquote(folder), *child) for folder, *child in path_segments]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | None) -> str:
    """Format ``value`` as an escaped SQL string literal, or NULL if it is None."""
    return "NULL" if value is None else "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"


def _is_internal_column(column: str) -> bool:
    return column.startswith(BOOKKEEPING)


def _partition_clause(part: Part, layout: TableLayout) -> str:
    partition_spec = f"{_FOLDER_COLUMN} = {sql_literal(part.folder)}"
    if layout.partition_by:
        partition_spec += f", {quoted(layout.partition_by)} = {sql_literal(part.value)}"
    return f"PARTITION ({partition_spec}) LOCATION {sql_literal(part.path)}"


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])
