"""Structured Streaming versions of the roll-up, session table and labels.

Each stream keeps its running aggregates in Spark's checkpointed state
store (no watermark, so late rows are never dropped) and writes the keys
that changed in each micro-batch to a folder named after the batch. A batch
that is retried after a failure overwrites its own folder, so restarts
neither lose nor double-count rows. The current table is the latest version
of every key across the batch folders.
"""
