"""Custom exceptions raised by tradetape jobs."""


class TradetapeError(Exception):
    """Base class for all tradetape exceptions."""


class SettingsError(TradetapeError):
    """A job was started with a missing or invalid setting."""


class StorageError(TradetapeError):
    """A table could not be opened or modified. Its existing data is unchanged."""


class ConcurrentWriteError(StorageError):
    """Another job committed to the table first. The failed job is safe to retry."""


class ConvergenceError(TradetapeError):
    """An iterative job did not converge to the required tolerance."""


def require_settings(**settings: object) -> None:
    """Raise :class:`SettingsError` listing all settings that are None or blank, if any."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or (isinstance(value, str) and not value.strip())
    ]
    if missing:
        raise SettingsError(f"Missing required settings: {', '.join(missing)}")
