"""Structured Streaming jobs that process the attendance feed.

Records can arrive weeks late and must still be included, so no job uses a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
