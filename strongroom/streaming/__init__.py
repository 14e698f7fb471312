"""Streaming jobs that update tables as new files arrive.

Rows may arrive arbitrarily late and must still be processed, so no job sets a watermark. Each job
resumes from its checkpoint in the warehouse, and replayed micro-batches are written idempotently.
"""
