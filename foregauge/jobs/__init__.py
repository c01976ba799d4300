"""Jobs that modify the stored tables. Each is safe to retry after a failure."""
