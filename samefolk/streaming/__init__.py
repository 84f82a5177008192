"""Structured Streaming jobs that update tables incrementally as rows arrive.

No job sets a watermark, so late data is never dropped and results are independent of arrival
order and micro-batch boundaries.
"""
