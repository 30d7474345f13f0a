"""Structured Streaming jobs. Each takes a streaming DataFrame and returns its running query.

Results do not depend on micro-batch boundaries or restarts. Jobs that must not drop late events keep
their history in partitioned tables, and each batch reads and rewrites only the affected partitions.
`grain` sets the partition granularity: daily for a live feed, monthly for a replay.
"""
