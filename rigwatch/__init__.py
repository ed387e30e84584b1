"""Build and test telemetry analytics for a device farm, on Apache Spark."""

__version__ = "0.1.0"
