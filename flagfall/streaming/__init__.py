"""Structured Streaming versions of the jobs. They share their logic with the batch operators.

Each function starts and returns a query. Restarting from the same checkpoint causes no data loss or
duplicates. No stream uses a watermark: trips, requests and duplicates are handled however late they
arrive, and a future timestamp from one taximeter can't cause other records to be dropped as late.
"""
