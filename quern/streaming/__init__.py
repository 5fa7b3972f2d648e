"""Structured Streaming jobs.

Streams are read from folders where files land (text lines or Parquet message logs)
or from a message broker.  Stateful jobs keep their state and input positions in a
checkpoint folder, one per query, so a stopped query resumes where it left off.
Sinks write each micro-batch to its own ``batch_id=N`` folder in overwrite mode, so a
batch that is re-run after a failure replaces its earlier output instead of adding to it.
"""
