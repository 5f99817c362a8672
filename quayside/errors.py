"""Exceptions that abort a job before it publishes incorrect data."""


class SchemaError(ValueError):
    """A required column is missing or has a type that would lose information."""


class RefusedLoadError(ValueError):
    """A job rejected its input and left its tables unchanged."""


class MalformedRowsError(RefusedLoadError):
    """Report rows with an unparseable period or number were found in strict mode."""


class UnreadableFileError(RefusedLoadError):
    """A download directory has no readable files, or an unreadable file was found in strict mode."""


class ConvergenceError(RuntimeError):
    """An iterative algorithm did not converge within its iteration limit."""


class ScratchSpaceError(RuntimeError):
    """The session runs on a cluster but has no shared directory configured for intermediate tables."""
