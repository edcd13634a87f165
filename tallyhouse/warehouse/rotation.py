"""Promote a staging table to the live table by renaming it."""

from __future__ import annotations

from tallyhouse.warehouse.tables import Table, TableMissingError


def promote_table(staging: Table, live: Table, backup: Table) -> None:
    """Rename ``staging`` to ``live``, with the old live table replacing any existing ``backup``.

    No data is moved. The live table is briefly unavailable between the two renames. If interrupted
    at any point, a retry completes the promotion without dropping anything else.
    """
    if not staging.exists():
        raise TableMissingError(f"There is no table {staging.full_name}")
    if live.exists():
        backup.drop(if_exists=True)
        live.rename(backup.name)
    staging.rename(live.name)
