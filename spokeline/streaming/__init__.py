"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns a writer with its checkpoint configured. Set a trigger and start it, or `drain` it.

Polls can arrive days late and must still be processed, so no watermark is used to expire state.
Unbounded state is therefore stored in day-partitioned tables, where each micro-batch rewrites only
the folders that contain its keys. State with one row per station is stored in a small table.
"""
