"""JSON document collections: mappings, schema evolution and a store keyed by id."""
