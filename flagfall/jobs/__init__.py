"""Batch jobs. Each writes to a ``Warehouse`` and is safe to retry after a failure."""
