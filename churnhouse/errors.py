"""Custom exceptions raised by the jobs."""


class ChurnhouseError(Exception):
    """Base class for all churnhouse exceptions."""


class MissingInputError(ChurnhouseError):
    """Raised when a job has no input file, table or loadable download."""


class DataQualityError(ChurnhouseError):
    """Raised when data violates an enforced data quality rule."""
