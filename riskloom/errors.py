"""Exceptions that callers can handle."""


class RiskloomError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingInputError(RiskloomError):
    """Raised when a required path, column or setting is missing."""


class ModelNotFoundError(MissingInputError):
    """Raised when the registry has no matching model."""


class UnfittableDataError(RiskloomError):
    """Raised when the data is readable but the requested model or encoding cannot be fitted."""


class SingleClassError(UnfittableDataError):
    """Raised when the training data does not contain both classes."""
