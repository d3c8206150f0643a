"""Exceptions raised explicitly by jobs. A job is safe to rerun after any of them."""


class SlotgridError(Exception):
    """Base class for all errors in this package."""


class CellConflictError(SlotgridError):
    """Two source rows map to the same matrix cell."""


class InvalidWorksheetError(SlotgridError):
    """A worksheet's header or cells do not match the expected schema."""


class MalformedExportError(SlotgridError):
    """A CSV export cannot be read without misaligning cells."""


class MissingTableError(SlotgridError):
    """A table was read before anything was committed to it."""


class ConcurrentWriteError(SlotgridError):
    """Another writer committed to the table during this write."""


class IncompleteLoadError(SlotgridError):
    """The rows staged in the database do not match the rows that were sent."""


class DeliveryError(SlotgridError):
    """A remote service did not accept part of a worksheet."""


class ConfigurationError(SlotgridError):
    """The session or job directories are configured in a way that would cause data loss."""
