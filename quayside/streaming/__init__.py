"""Structured Streaming versions of the load and monitoring jobs.

Each ``start_*`` function takes a streaming DataFrame or a watched directory and checkpoints to the warehouse,
so it resumes after a restart. Sinks must be idempotent, since a micro-batch may be delivered twice. Each
stream has a companion job that replays an input table through it in download order and returns the result.
"""
