"""Structured Streaming jobs that incrementally update persisted results during a campaign.

Each job is a class that owns one folder. ``start(stream, interval)`` starts its queries, resuming
from their checkpoints, and ``current()`` reads the latest result.
"""
