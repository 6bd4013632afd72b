"""Structured Streaming jobs: the post lake, subscriptions, quotes and upserts."""
