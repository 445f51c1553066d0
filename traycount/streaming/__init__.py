"""Structured Streaming versions of the incremental jobs.

Each job reads its inputs with ``spark.readStream`` and applies every
micro-batch with ``foreachBatch``.  A batch writes only to paths derived from
its batch id or to the date partitions it recomputes, so a batch replayed
after a stop or a lost executor rewrites the same files: together with the
stream checkpoint this gives exactly-once results.
"""
