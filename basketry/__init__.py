"""A grocery order warehouse and market-basket analytics on Apache Spark."""

__version__ = "0.1.0"
