"""Custom exceptions raised by jobs."""


class VerificationError(RuntimeError):
    """Written data failed the validation required before it is published to readers."""


class SchemaChangeError(ValueError):
    """A batch would change the data type of an existing column."""


class OutputConflictError(RuntimeError):
    """An output directory contains results from a different job, parameters or input."""
