"""Structured Streaming jobs over the application log.

Every job reads the log folder as an unbounded stream, checkpoints its
progress, and writes each micro-batch idempotently (a replayed batch
overwrites its own ``batch_id`` folder), so stopping and restarting from the
checkpoint neither loses nor repeats rows.
"""
