"""Jobs that replay a stored log as a stream and return the resulting table."""
