"""Model and forecast evaluation."""
