"""Structured Streaming jobs that incrementally update stored tables.

Games and uploads can arrive weeks late, so no job uses a watermark or drops late data. Each produces the
same result regardless of arrival order and micro-batch boundaries, and batch replays are idempotent.
"""
