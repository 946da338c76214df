"""Readers for raw inputs: stored tables, JSON event files, upload bodies and
the record stream."""
