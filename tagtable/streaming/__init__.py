"""Structured Streaming jobs that process files as they arrive in input folders.

Each ``start_*`` function returns the running query. By default the query processes all available input and stops,
which suits scheduled runs; pass ``every`` to keep it running at that trigger interval. Restarting from the same
checkpoint neither loses nor duplicates input.
"""
