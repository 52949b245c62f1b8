"""Tables maintained incrementally by Structured Streaming.

Each class provides a ``process`` method for ``runner.start`` and stores its state in write-once
tables. Batch processing is idempotent, and results are independent of arrival order and batch
boundaries.
"""
