"""Time-series features and summaries of the vital-sign readings."""
