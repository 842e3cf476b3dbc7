"""Spark jobs that take screening records from raw deliveries to monitored risk predictions."""

from riskweave.config import SCREENING, Config, FitSettings, Roles, load_config

__all__ = ["SCREENING", "Config", "FitSettings", "Roles", "load_config"]
