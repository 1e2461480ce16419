"""Structured Streaming jobs. Their results do not depend on batching, arrival order or restarts.

No job sets a watermark, so corrections are processed no matter how late they arrive.
"""
