"""Structured Streaming versions of the incremental jobs.

No job sets an event-time watermark: late rows must not be dropped, and a channel's first crawl
contains years of history. Most jobs merge each micro-batch into a stored table. The merge is
idempotent and independent of batch order, so the table is the only state they need.
"""
