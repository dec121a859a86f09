"""Exceptions raised when a job rejects its input or output."""

from __future__ import annotations

from collections.abc import Sequence


class TillbookError(Exception):
    """Base class for Tillbook errors. The CLI converts these to a non-zero exit code."""


class MissingInputError(TillbookError):
    """The input path contains no readable data."""


class ConcurrentWriteError(TillbookError):
    """Continuing would overwrite changes committed by a concurrent run."""

    def __init__(self, output: str):
        super().__init__(
            f"another run has committed to {output} meanwhile; run this one again"
        )


class SchemaMismatchError(TillbookError):
    """The input has missing or unexpected columns."""

    def __init__(self, missing: Sequence[str], extra: Sequence[str]):
        self.missing = list(missing)
        self.extra = list(extra)
        super().__init__(
            f"missing columns: {self.missing}; extra columns: {self.extra}"
        )


class SourceChangedError(TillbookError):
    """The fingerprint of the raw lines does not match the expected fingerprint."""

    def __init__(self, expected: int, actual: int):
        self.expected, self.actual = expected, actual
        super().__init__(
            f"the source fingerprint is {actual}, but {expected} was expected"
        )


class ConstraintViolationError(TillbookError):
    """Tables violate their declared constraints and are not published."""

    def __init__(self, violations: Sequence[str]):
        self.breaches = list(violations)
        super().__init__("broken rules: " + "; ".join(self.breaches))


class ChecksFailedError(TillbookError):
    """A quality gate has failed checks. Its report has already been written."""

    def __init__(self, gate: str, failed_checks: Sequence[str]):
        self.gate = gate
        self.failed_checks = list(failed_checks)
        super().__init__(f"{gate} failed: " + ", ".join(self.failed_checks))
