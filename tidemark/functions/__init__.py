"""Column expressions: dates, text cleaning and metrics."""
