"""Ridership analytics for the transit network."""
