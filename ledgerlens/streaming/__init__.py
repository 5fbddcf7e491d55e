"""Streaming and incremental maintenance of the payout tables.

Raw payout files land in a folder as they arrive.  A deduplicating stream
appends each payout once to a partitioned store through Spark's
exactly-once file sink; downstream streams read that store and keep derived
tables current with ``foreachBatch``, recomputing only the partitions a
micro-batch touched and overwriting exactly those.  Every write is keyed by
its partitions or its micro-batch id, so replaying a micro-batch after a
restart rewrites the same files with the same rows.
"""
