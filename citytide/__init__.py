"""City transport analytics on Spark: typical-day profiles, arrival boards and zone maps."""

__version__ = "0.1.0"
