"""Jobs that process a database fleet's statement log, lock samples and counters."""
