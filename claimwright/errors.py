"""Exceptions for expected job failures."""


class ClaimwrightError(Exception):
    """Base class for all errors raised by this library."""


class SourceError(ClaimwrightError):
    """An input is missing, unreadable or in the wrong location."""


class SchemaError(ClaimwrightError):
    """A table lacks a required column, or a write would drop an existing column or change its type."""


class QualityError(ClaimwrightError):
    """Data failed a quality check that must pass before it is committed."""


class ConcurrentWriteError(ClaimwrightError):
    """Another writer is modifying the same store."""
