"""Exception types that callers may want to handle separately."""


class DataQualityError(Exception):
    """A data quality check failed, and none of the data was published."""


class DuplicateKeyError(DataQualityError):
    """Multiple rows share a key that must be unique."""


class EmptyBatchError(DataQualityError):
    """A batch that must contain rows is empty."""


class LateBatchError(DataQualityError):
    """Loading a late-arriving batch would roll back newer batches that can't be replayed."""


class SchemaError(ValueError):
    """Columns or types don't match the declared or stored schema."""


class MissingVersionError(LookupError):
    """The requested table or table version doesn't exist."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table first; the write can be retried."""
