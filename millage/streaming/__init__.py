"""Streaming jobs that update tables incrementally as source files arrive.

Rows may arrive months late and must still be included, so no job uses a watermark. Each job processes the
available data and returns its table. When rerun on the same warehouse, it resumes from its checkpoint.
With ``poll_seconds`` it keeps running instead, polling for new files at that interval.
"""
