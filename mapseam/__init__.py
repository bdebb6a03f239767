"""Quality control and repair of topographic vector layers on Apache Spark."""

__version__ = "0.1.0"
