"""ledgerline: Spark jobs that turn landed transaction and clickstream files into clean,
partitioned, analytics-ready tables, with profiling, validation and run logs as tables."""

__version__ = "0.1.0"
