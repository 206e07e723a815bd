"""Structured Streaming jobs over landing folders of arriving files.

Each job reads new files as a stream, processes them in micro-batches with
``foreachBatch``, and keeps its progress in a checkpoint folder: a stopped run
resumes at the first uncommitted batch. State tables are merged with
idempotent rules, so a replayed batch never counts twice. Jobs run with an
available-now trigger: they process everything that has arrived, then stop.
"""
