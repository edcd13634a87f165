"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallyhouse.warehouse import Table


class Stopped(BaseException):
    """A simulated crash. The library never catches it, so no cleanup or error reporting runs."""


@contextmanager
def stop_before_commit(number):
    """Crash the ``number``-th table change after its files are written but before it commits."""
    original_switch = Table._switch
    commit_counter = count(1)

    def fail_before_commit(*args):
        if next(commit_counter) == number:
            raise Stopped
        original_switch(*args)

    with patch.object(Table, "_switch", fail_before_commit):
        yield


@contextmanager
def stop_once_after_each_table():
    """Fail just after the first commit to each table. Yield the list of affected table names."""
    original_switch, failed_tables = Table._switch, []

    def fail_after_commit(table, *args):
        original_switch(table, *args)
        if table.name not in failed_tables:
            failed_tables.append(table.name)
            raise RuntimeError(f"Stopped after {table.name}")

    with patch.object(Table, "_switch", fail_after_commit):
        yield failed_tables
