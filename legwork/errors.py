"""Exceptions for failed job preconditions. Each is raised before anything is written."""

from __future__ import annotations


class JobError(Exception):
    """Base class for job errors that the user can fix."""


class MissingInputError(JobError, FileNotFoundError):
    """An input table, directory or file does not exist."""


class MissingColumnsError(JobError, ValueError):
    """A table is missing required columns."""

    def __init__(self, columns: list[str]):
        super().__init__(f"missing required columns: {', '.join(columns)}")
        self.columns = columns


class InvalidOptionError(JobError, ValueError):
    """A parameter has an invalid value."""


class TargetMismatchError(JobError):
    """The target's existing contents are incompatible with the job's output."""
