"""Structured Streaming jobs that consume the crawler's feeds.

Each job takes a streaming DataFrame from any source, checkpoints its progress, and writes every
micro-batch exactly once. None uses a watermark: rows can arrive days late, be duplicated at any time
or carry future timestamps, so a watermark would drop valid data.
"""
