"""Shop traffic analytics and warehouse loads on Apache Spark."""

__version__ = "0.1.0"
