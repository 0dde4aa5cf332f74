"""Exceptions that abort a job with a user-facing message."""


class RoadgaugeError(Exception):
    """Base class for all roadgauge exceptions."""


class InputNotFoundError(RoadgaugeError):
    """An input table does not exist at the given path."""


class SchemaError(RoadgaugeError):
    """An input column is missing or has the wrong data type."""


class ModelNotFoundError(RoadgaugeError):
    """No model has been saved at the given path."""


class ModelTooLargeError(RoadgaugeError):
    """A model is too large to send to every task."""


class NoObservationsError(RoadgaugeError):
    """There are no observed volumes to train on."""


class StageOrderError(RoadgaugeError):
    """A stage was started before its upstream stage completed."""


class StorageError(RoadgaugeError):
    """Shared storage is not configured, or a path cannot be written safely."""
