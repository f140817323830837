"""Document retrieval with cited answers, and price-ratio analysis of a portfolio, on Spark."""

__version__ = "0.1.0"
