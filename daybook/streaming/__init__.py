"""Structured Streaming versions of the feed upsert and live traffic, sales and session views."""
