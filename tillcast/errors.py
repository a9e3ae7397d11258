"""Exceptions that abort a job."""


class InputError(ValueError):
    """Raised when input fails a validation check required for correct results."""
