"""Catalog tables with atomic commits."""

from tallyhouse.warehouse.errors import (
    ConcurrentChangeError,
    EmptyResultError,
    ForeignRootError,
    TableExistsError,
    TableMissingError,
)
from tallyhouse.warehouse.snapshots import BOOKKEEPING
from tallyhouse.warehouse.tables import Batch, Table, Warehouse

__all__ = [
    "BOOKKEEPING",
    "Batch",
    "ConcurrentChangeError",
    "EmptyResultError",
    "ForeignRootError",
    "Table",
    "TableExistsError",
    "TableMissingError",
    "Warehouse",
]
