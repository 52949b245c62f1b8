"""Rebuild the state of a key-value store from its command log, for all keys at once.

A command log has the columns ``seq`` (unique, defines execution order), ``ts``, ``cmd``
(case-insensitive), ``cache_key`` and ``args``. Collections are returned in long format, one row
per element, so a large key never becomes a single oversized row. Commands with malformed
arguments are ignored.
"""
