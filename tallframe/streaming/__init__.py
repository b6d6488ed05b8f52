"""Structured Streaming versions of the batch jobs, for continuously arriving files.

Every stream can be stopped and restarted with the same paths without data loss or duplicates.
"""
