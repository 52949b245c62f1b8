"""Jobs that process a key-value store's command log and command files."""
