"""Data quality checks for readings, and time series diagnostics relevant to forecasting."""
