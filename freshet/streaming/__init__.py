"""Incremental table updates with Structured Streaming.

These streams do not use watermarks: pages can arrive days late and must never be dropped.
"""
