"""Column expressions for calendar features, error metrics, statistics and CSV text."""
