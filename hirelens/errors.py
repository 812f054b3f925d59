"""Exceptions for user-correctable errors."""


class InputError(ValueError):
    """Raised when a job receives invalid arguments."""


class SourceError(InputError):
    """Raised when a source table or column is missing or has the wrong type or format."""
