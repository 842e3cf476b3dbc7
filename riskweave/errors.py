"""Exceptions raised for invalid job configuration or input data."""


class RiskweaveError(Exception):
    """Base class for all riskweave exceptions."""


class ConfigError(RiskweaveError):
    """A setting is unknown, has the wrong type or is out of range."""


class SchemaError(RiskweaveError):
    """A required column is missing or has the wrong data type."""


class KeyViolationError(RiskweaveError):
    """A key violates a uniqueness or not-null constraint."""


class TrainingDataError(RiskweaveError):
    """A classifier cannot be fitted on the given training data."""


class ReconciliationError(RiskweaveError):
    """The number of rows written does not reconcile with the number of records received."""


class NotFoundError(RiskweaveError):
    """A table, model, alias or run does not exist."""
