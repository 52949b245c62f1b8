"""Text analysis and batch search over tables of queries.

Documents have a unique ``doc_id`` and searches a unique ``search_id``.
"""
