"""DataFrame-in, DataFrame-out catalogue jobs."""
