"""Structured Streaming versions of the jobs.

Sources are folders that receive files; every query keeps its offsets in a
checkpoint folder, so a stopped query resumes where it left off without
losing or repeating a file.  Results go either to a file sink (exactly-once
through its commit log) or, for running totals, to a log of per-batch
partial aggregates written idempotently from ``foreachBatch`` and summed on
read (no streaming state, so late rows of any age still count).
"""
