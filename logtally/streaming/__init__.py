"""Streaming jobs that update tables incrementally as log lines arrive.

Files can arrive days late and no request may be dropped, so these jobs cannot use a watermark.
Without one, Spark's state store would grow unbounded on the executors. The stored table holds the
state instead: each micro-batch is aggregated and then merged into only the affected partitions.
"""
