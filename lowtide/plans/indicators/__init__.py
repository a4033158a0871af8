"""Jobs that compute per-bar indicators and maintain the indicator tables."""
