"""Batch jobs that write files and tables.

Jobs raise on failure so the scheduler can retry. Each table has a single writer at a time.
"""
