"""Structured Streaming jobs that incrementally update warehouse tables from incoming feeds.

Rows can arrive months late and must not be dropped, so no job uses a watermark. Each job commits
a micro-batch's output together with its batch id, which makes replays after a restart idempotent.
"""
