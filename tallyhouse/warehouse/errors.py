"""Exceptions raised when a table operation is rejected. The table is always left unchanged."""


class TableExistsError(ValueError):
    """A table with the given name already exists."""


class TableMissingError(LookupError):
    """No table with the given name exists."""


class EmptyResultError(ValueError):
    """The result to be published is empty."""


class ConcurrentChangeError(RuntimeError):
    """Another writer changed the table while this change was being prepared."""


class ForeignRootError(ValueError):
    """The root directory belongs to another database."""
