"""Structured Streaming jobs over file sources.

These jobs do not use watermarks: duplicates and late data can arrive at any time, and results must
match a batch run over the same rows regardless of batch boundaries, arrival order or restarts.
"""
