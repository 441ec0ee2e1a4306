"""Structured Streaming jobs that incrementally update warehouse tables.

Each job checkpoints to its warehouse and resumes from that checkpoint on restart. No job sets a
watermark, because late data must be processed like any other row.
"""
