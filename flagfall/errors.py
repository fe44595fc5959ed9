"""Exceptions for expected job failures."""


class JobError(RuntimeError):
    """Raised when a job cannot continue because of its data or configuration."""


class EmptyInputError(JobError):
    """Raised when a required input has no rows."""


class UnreadableFileError(JobError):
    """Raised when a file in the landing zone cannot be read as Parquet."""


class MissingModelError(JobError):
    """Raised when a required model is not in the registry."""


class SchemaGapError(JobError):
    """Raised when a column is missing from some months and the gap is undocumented."""


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error, without the query plan or stack trace."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
