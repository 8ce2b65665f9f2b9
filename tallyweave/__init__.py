"""Word counts, citation graphs and ranked star tables on Apache Spark."""

__version__ = "0.1.0"
