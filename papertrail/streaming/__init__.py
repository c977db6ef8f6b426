"""Structured Streaming jobs: ingest and counts that stay current as rows arrive.

Every job keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended. Results are written either by Spark's exactly-once file
sink or by ``foreachBatch`` into a folder per batch id that a replayed batch
overwrites with the same rows, so a restart never duplicates output.
"""
