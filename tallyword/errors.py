"""Exceptions raised by the jobs."""


class InputError(ValueError):
    """A path is missing or already exists, or an input has an invalid schema or no valid rows."""
