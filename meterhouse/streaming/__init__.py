"""Structured Streaming jobs.

Each `start_*` function returns its running query. By default the query processes the available
data and terminates, which suits scheduled runs; with an `interval` it keeps running. Progress is
stored in the checkpoint directory, and replaying a micro-batch after a restart is idempotent.

No job sets a watermark: records arrive months late and some are dated years in the future, so any
watermark would drop valid rows.
"""
