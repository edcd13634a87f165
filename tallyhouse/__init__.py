"""Product analytics and atomic table loads for Apache Spark."""

__version__ = "0.1.0"
