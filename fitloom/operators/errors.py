"""Exceptions caused by the input data rather than by a bug."""


class FitError(ValueError):
    """Raised when a model cannot be fitted to the input rows."""
