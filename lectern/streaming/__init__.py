"""Structured Streaming versions of the request-driven jobs.

Every stream reads the request log as files arriving in a folder, drops
redelivered copies, and writes through ``foreachBatch`` into one folder per
micro-batch id. A replayed micro-batch (after a crash between writing and
committing) overwrites its own folder, so restarts neither lose nor double
output. Aggregating streams keep their state under a watermark that tolerates
the log's maximum lateness; their output folders hold the updated rows of each
micro-batch, and readers take the newest row per key.
"""
