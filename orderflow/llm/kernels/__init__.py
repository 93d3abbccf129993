"""NumPy code that works on one bounded chunk of rows inside a task."""
