"""Text analysis, ranked search and matching over the catalogue."""
