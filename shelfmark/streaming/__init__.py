"""Structured Streaming jobs: incremental ingest, change feed and push-feed serving.

Each stream reads arriving Parquet files with ``readStream``, keeps one small
state row per key in Spark's state store (``applyInPandasWithState``) and
appends its results to a file sink; the checkpoint makes it exactly-once
across restarts.  No watermark is used: late provider dates are accepted and
win by arrival, as in the batch jobs.
"""
