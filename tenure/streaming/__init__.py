"""Incremental loaders: daily batch upserts and Structured Streaming jobs."""

from tenure.streaming.daily import apply_daily_batches, purchase_daily_upsert

__all__ = ["apply_daily_batches", "purchase_daily_upsert"]
