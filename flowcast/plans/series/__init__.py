"""Bucket totals and the series, windows and tails used as model inputs."""
