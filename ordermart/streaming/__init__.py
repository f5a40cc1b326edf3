"""Streaming ingest and incremental merges: the landing stream, incremental
cleaning of order lines, daily revenue from the stream, and the customer change
feed (latest-wins upserts and dated history)."""
