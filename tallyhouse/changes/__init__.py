"""Change data capture (CDC) logs: replay, row history and transaction tracking.

A change log has the columns ``seq`` (the log position; rows with equal ``seq`` are duplicates),
``origin`` and ``txn`` (the transaction key), ``ts``, ``table_name``, ``op`` (insert, update, delete
or commit), ``row_id``, and the row images ``old_row`` and ``new_row``. Rows may be in any order.
"""
