"""Exceptions raised by jobs."""


class IntegrityError(RuntimeError):
    """A job's output violates a data model constraint, so nothing was published."""
