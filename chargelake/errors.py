"""Exceptions raised when bad input would cause a job to write incorrect output."""


class DataError(ValueError):
    """The input data violates a job's preconditions."""


class ColumnCollisionError(DataError):
    """Two different fields map to the same column name."""


class DuplicateKeyError(DataError):
    """A merge source contains duplicate keys."""


class SchemaMismatchError(DataError):
    """A required column is missing from a table or has an unexpected type."""


class IntegrityError(DataError):
    """Rows were lost or reference parent rows that do not exist."""


class UnreadableFilesError(DataError):
    """A job would skip files that contain data."""
