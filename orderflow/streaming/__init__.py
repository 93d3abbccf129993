"""Structured Streaming jobs.

Each job takes a streaming DataFrame and its output tables, and returns a ``DataStreamWriter``. The
caller sets a checkpoint location and a trigger, or passes the writer to ``runner.run_available_now``.
"""
