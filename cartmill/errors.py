"""Exceptions that jobs raise for expected failures."""


class CartmillError(Exception):
    """Base class for all errors raised by the library."""


class SchemaError(CartmillError):
    """An input is missing a column required by its declared schema."""


class BadDataError(CartmillError):
    """A job in strict mode found invalid input that it would otherwise quarantine."""


class KeyViolationError(BadDataError):
    """A table's key violates a not-null or uniqueness constraint."""


class StorageError(CartmillError):
    """A directory or table is missing, or is not in the state that a job requires."""


class ConvergenceError(CartmillError):
    """An iterative computation did not converge to the required tolerance."""
