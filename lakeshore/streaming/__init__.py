"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it stopped without losing or repeating input rows.  Sinks are
written through ``foreachBatch`` into the table store; each batch's write is
keyed by the batch id or merges by key, so a batch that is retried after a
failure has the same effect as running once.
"""
