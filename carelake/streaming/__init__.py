"""Structured Streaming versions of the jobs.

Every job reads its source as a stream, applies the batch operators to
each micro-batch in ``foreachBatch`` and keeps its source offsets in a
checkpoint.  Each batch's writes are idempotent (versioned commits keyed
by batch id, anti-joins against rows already landed, and landed rows tagged
with the batch that landed them), so a batch replayed after a failure
changes nothing.
"""
