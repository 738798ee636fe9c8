"""Structured Streaming versions of the log jobs (see :mod:`.jobs`)."""
