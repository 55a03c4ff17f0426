"""Multi-currency price data on Spark: exchange rates, incremental price loads and NOK views."""

__version__ = "0.1.0"
