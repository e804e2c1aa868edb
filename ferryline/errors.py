"""Exceptions raised by jobs, and helpers for validating settings."""


class ConfigurationError(ValueError):
    """Raised when a job's settings are invalid, before any data is written."""


class VerificationError(RuntimeError):
    """Raised when a job's output does not match its source data."""


class RowsRejectedError(RuntimeError):
    """Raised when a table rejects a batch because of invalid rows; none of the batch is written."""


def require_non_blank(**settings: object) -> None:
    """Raise ``ConfigurationError`` if any setting is missing, empty or blank."""
    missing = [
        name
        for name, value in settings.items()
        if not (value.strip() if isinstance(value, str) else value)
    ]
    if missing:
        raise ConfigurationError(f"missing settings: {', '.join(missing)}")


def require_at_least(minimum: int, **settings: int) -> None:
    """Raise ``ConfigurationError`` if any numeric setting is below ``minimum``."""
    for name, value in settings.items():
        if value < minimum:
            raise ConfigurationError(f"{name} must be at least {minimum}, not {value}")
