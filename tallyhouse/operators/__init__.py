"""General-purpose DataFrame transformations. None of them mutates its input."""
