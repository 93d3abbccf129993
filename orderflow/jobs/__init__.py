"""Batch jobs that write warehouse tables."""
