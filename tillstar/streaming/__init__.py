"""Structured Streaming jobs that incrementally update published tables.

Each ``start_*`` function takes a stream and a destination and returns the running query. By
default the query processes all available data and stops; a restart resumes from its checkpoint.
No job uses a watermark, because late-arriving sales must never be dropped.
"""
