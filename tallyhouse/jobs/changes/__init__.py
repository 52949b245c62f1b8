"""Change data capture (CDC) and replication jobs."""
