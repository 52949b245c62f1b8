"""Physical plan helpers: lineage truncation and sizing."""
