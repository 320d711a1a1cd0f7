"""Structured Streaming jobs that keep tables current as the feed arrives.

No job uses a watermark, because corrections must be applied however late they arrive. Spark may
replay a micro-batch after a restart, so all writes are idempotent.
"""
