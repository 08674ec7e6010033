"""Industrial energy analytics on Spark: ingestion, validation, modelling and aggregation of meter readings."""

from wattmill.config import DEFAULT_RULES, Period, Rules, Shift

__all__ = ["DEFAULT_RULES", "Period", "Rules", "Shift"]
