"""Exceptions raised when a load is rejected."""


class LoadError(Exception):
    """A load was rejected; the target table is unchanged."""


class ConstraintViolation(LoadError):
    """Rows violate a key, accepted-values or other table constraint."""


class MissingSnapshot(LoadError):
    """A load depends on a period whose snapshot is missing or incomplete."""


class MissingInput(LoadError):
    """A source has no rows for the load date."""


class UnfinishedErasure(LoadError):
    """An erasure is in progress or was interrupted, so tables may be partially rewritten."""


class NotAWarehouse(LoadError):
    """The target directory is in use for something other than a warehouse."""
