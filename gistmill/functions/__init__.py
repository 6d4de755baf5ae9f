"""Row-wise column expressions, usable in both batch and streaming jobs."""
