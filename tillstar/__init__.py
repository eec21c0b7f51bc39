"""Star schemas, reports and forecasts for e-commerce transactions, built on Spark."""

__version__ = "0.1.0"
