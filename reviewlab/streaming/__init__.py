"""Incremental versions of the review jobs on Structured Streaming.

Review records arrive as files in a landing folder, read in arrival order. Each
micro-batch is merged into stored tables exactly once, so a stopped query restarts
from its checkpoint without losing or double-counting records.
"""
