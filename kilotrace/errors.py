"""User-facing exceptions for actionable job failures."""


class InputError(Exception):
    """Raised when a required input, column or setting is missing or invalid."""


class VerificationError(Exception):
    """Raised when a dataset fails read-after-write verification."""
