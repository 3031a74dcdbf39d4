"""Reports and study tables on readmissions and hospital utilization."""
