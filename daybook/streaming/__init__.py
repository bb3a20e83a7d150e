"""Streaming jobs that update tables incrementally as files and log entries arrive.

Late data must never be dropped, which rules out watermarks, and without a watermark Spark's state
store would grow without bound. The jobs persist their state in partitioned tables instead. Each
micro-batch reads and rewrites only the affected partitions. Micro-batches are idempotent, so a
stopped or failed job can simply be restarted from its checkpoint.
"""
