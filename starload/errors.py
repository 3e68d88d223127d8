"""Exceptions that callers can handle."""


class StarloadError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(StarloadError):
    """A column is missing, unexpected, or of a different type than the schema declares."""


class UnreadableTableError(StarloadError):
    """A location is not empty but does not contain a readable table."""


class ConcurrentWriteError(StarloadError):
    """Another writer modified the table between the read and the commit."""


class IncompleteWriteError(StarloadError):
    """The rows a database received do not match the rows sent."""


class AmbiguousChangeError(StarloadError):
    """An update or merge has conflicting values for the same key."""


class ReconciliationError(StarloadError):
    """Warehouse figures do not reconcile with the source."""
