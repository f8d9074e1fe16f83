"""Column expressions, and the network arithmetic that runs inside tasks."""
