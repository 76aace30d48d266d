"""Structured Streaming jobs that read from landing directories.

Revisions and duplicates can arrive arbitrarily late, so no watermark is safe, and without one the
state store grows without bound. These jobs keep their state in partitioned tables instead.
Micro-batches are applied idempotently, so replaying the last one after a restart has no effect.
"""
