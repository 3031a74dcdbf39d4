"""Jobs that persist and refresh the mart and its sources."""
