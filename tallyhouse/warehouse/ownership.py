"""Bind a warehouse's root directory to the single catalog database that tracks its contents.

Any other database, including one with the same name in another metastore, would see the live
directories as orphaned. The owner therefore has a random ID, recorded in the name of an empty
marker directory under the root.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from tallyhouse import folders
from tallyhouse.warehouse.errors import ForeignRootError
from tallyhouse.warehouse.snapshots import sql_literal, quoted

_OWNER_ID_PROPERTY = "tallyhouse.id"


def claim_root(spark: SparkSession, database: str, root: str) -> None:
    """Ensure that ``database`` exists and owns ``root``. Raise if another database owns it."""
    exists = spark.catalog.databaseExists(database)
    database_id = _get_database_id(spark, database) if exists else None
    owners = folders.list_subfolders(spark, f"{root}/_owner")
    if other_owners := [
        owner for owner in owners if not owner.endswith(f"-{database_id}")
    ]:
        raise ForeignRootError(
            f"{root} belongs to the database {other_owners[0].partition('-')[0]}, and only in the "
            "metastore where that was created"
        )
    if not database_id:
        database_id, quoted_name = uuid.uuid4().hex, quoted(database)
        create_prefix = (
            f"CREATE DATABASE {quoted_name} LOCATION {sql_literal(root)} WITH"
        )
        ddl_prefix = f"ALTER DATABASE {quoted_name} SET" if exists else create_prefix
        spark.sql(
            f"{ddl_prefix} DBPROPERTIES ('{_OWNER_ID_PROPERTY}' = '{database_id}')"
        )
    if not owners:
        folders.make_folder(spark, f"{root}/_owner/{database}-{database_id}")


def _get_database_id(spark: SparkSession, database: str) -> str | None:
    details = dict(
        spark.sql(f"DESCRIBE DATABASE EXTENDED {quoted(database)}").collect()
    )
    match = re.search(
        rf"\({_OWNER_ID_PROPERTY},([0-9a-f]+)\)", details.get("Properties", "")
    )
    return match and match[1]
