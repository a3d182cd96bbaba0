"""Structured Streaming jobs that update tables incrementally.

Late rows are never dropped, so there are no watermarks. Running aggregates live in Spark's
state store. For button presses and uploads, the stored tables serve as the state, and a micro-batch
touches only the affected data. In both cases micro-batches are idempotent, which gives the
tables exactly-once semantics across restarts.

``follow_*`` functions start and return a streaming query. Without an ``interval`` it stops after
processing all available data; with one, such as '1 minute', it keeps running.
"""
