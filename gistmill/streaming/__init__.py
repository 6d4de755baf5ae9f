"""Structured Streaming jobs. Each job stores its tables and checkpoint in one folder, and resumes from there.

No job drops late data, so results do not depend on batching, arrival order or restarts.
"""
