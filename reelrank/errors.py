"""Exceptions that callers can handle."""


class ReelrankError(Exception):
    """Base class for errors raised explicitly by this package."""


class BadInputError(ReelrankError):
    """A job in strict mode encountered a line, request or id that it would otherwise have skipped."""


class ModelLoadError(ReelrankError):
    """A model directory is missing, incomplete or inconsistent."""


class PathExistsError(ReelrankError):
    """A write was rejected because the target path already exists."""
