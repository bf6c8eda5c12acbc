"""Exceptions raised by jobs for conditions the caller can correct."""


class MeterlineError(ValueError):
    """Base class for errors with a user-facing message."""


class InputError(MeterlineError):
    """An input is missing, is unreadable or lacks required columns."""


class OutputError(MeterlineError):
    """A result cannot be written to the requested location."""


class ModelError(MeterlineError):
    """The data is insufficient to fit the requested model."""
