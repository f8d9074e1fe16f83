"""Data sources and sinks: input tables, output stores and databases."""
