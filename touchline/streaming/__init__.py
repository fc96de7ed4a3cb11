"""Incremental versions of ingest and reports, on Structured Streaming.

Rows arrive as files in a landing folder, in arrival order.  Each job reads
them with ``readStream``, keeps its progress and operator state in a
checkpoint folder on shared storage, and can be stopped and restarted at any
point: a restarted query resumes after the last committed batch, and a
batch that ran but did not commit is replayed with the same input.

Spark keeps the running totals of aggregating jobs.  After every batch, all of
them are saved in that batch's own folder, and readers take the newest one.
"""
