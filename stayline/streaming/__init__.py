"""Structured Streaming jobs that incrementally update warehouse tables.

Records can arrive years late and must not be dropped, so these jobs use no watermark. Each job
produces the same tables regardless of arrival order and batching, and restarts without losing or
duplicating rows.
"""
