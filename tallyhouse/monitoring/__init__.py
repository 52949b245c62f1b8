"""Reports and alerts from the statement logs, lock samples and counters of a database fleet."""
