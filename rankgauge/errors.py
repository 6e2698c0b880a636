"""Errors raised when a campaign's data cannot be used."""

from collections.abc import Sequence


class ValidationError(ValueError):
    """Raised when the input fails a validation check.

    ``check`` names the check, ``total`` counts the violating IDs and ``offenders`` holds the first
    few, in order. ``listing``, if given, is the path to a Parquet table of all violations.
    """

    def __init__(
        self,
        check: str,
        message: str,
        offenders: Sequence[str] = (),
        total: int = 0,
        listing: str | None = None,
    ):
        super().__init__(message)
        self.check = check
        self.offenders = tuple(offenders)
        self.total = total
        self.listing = listing


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
