"""Hospital reporting, nearest-neighbour search, test-sweep analysis and corpus preparation on Apache Spark."""

__version__ = "0.1.0"
