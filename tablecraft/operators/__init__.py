"""DataFrame -> DataFrame operators and table jobs."""
