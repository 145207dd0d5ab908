"""Structured Streaming jobs that maintain running tables.

Each job reads a table folder as a file stream, keeps its running state in
Spark's state store (deduplication and aggregation), and writes every
micro-batch's changed rows with ``foreachBatch`` into ``updates/_batch=<id>``.
A batch rewrites only its own folder, so a batch replayed after a failure
replaces its earlier attempt, and the checkpoint makes the whole job
exactly-once.  The current table is the newest row per key across batches.
"""
