"""Structured Streaming versions of the ingest jobs.

Each job reads a raw table as a file stream, processes micro-batches, and
checkpoints its progress under the store, so a stopped stream restarted on
the same store resumes where it left off. Writes inside ``foreachBatch`` are
idempotent (inserts skip stored keys, merges take maxima, partitions are
recomputed from scratch), so a micro-batch replayed after a failure changes
nothing twice.
"""
