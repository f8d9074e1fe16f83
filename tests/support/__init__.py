"""Shared test utilities: hand-built tables, Python reference implementations of the jobs, and row comparison."""
