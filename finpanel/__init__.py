"""Company fundamentals and market data on Spark: from raw filings to growth predictions."""
