"""Structured Streaming jobs: point ingest, label-fix winners and request scoring.

Each job keeps its per-key state in Spark's state store (checkpointed below a
folder the caller names) and writes every micro-batch with ``foreachBatch``
into a folder named by the batch id.  A replayed batch after a restart
overwrites its own folder, so the output neither loses nor repeats rows.
Keyed tables are change logs: the live table is the newest change per key
(:func:`hingeline.streaming.changelog.latest`).
"""
