"""Structured Streaming jobs: continuous landing ingest, de-duplicated sales
lines, a live revenue board, weekly track sales and watermarked quarterly
revenue.

Every job keeps its progress (the stream checkpoint) and its output under
one folder inside ``spark.checkpoint.dir``, named after the job and its
source, so stopping and restarting a job resumes where it stopped.  Writes
are exactly-once: either Spark's file sink with its commit log, or
``foreachBatch`` writing each micro-batch as its own partition, which a
replayed batch overwrites instead of doubling.
"""
