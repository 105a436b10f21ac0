"""Errors that callers are expected to handle."""


class InputError(ValueError):
    """Raised when an input is missing, malformed, or fails validation in strict mode."""
