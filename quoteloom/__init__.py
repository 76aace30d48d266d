"""A market-data warehouse on Spark: daily prices, macroeconomic series and exchange rates."""

__version__ = "0.1.0"
