"""Readers and writers for declared tables, raw file formats, layouts, aliases and snapshots."""
