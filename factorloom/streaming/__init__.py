"""Structured Streaming jobs that keep the batch results up to date as files arrive.

Restatements arrive weeks late, so these jobs use no watermarks. Each micro-batch's writes are
idempotent, so the final result is the same regardless of arrival order, batch size or restarts.
"""
