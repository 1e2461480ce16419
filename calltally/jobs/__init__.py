"""Scheduled jobs. Each is idempotent and safe to rerun after a partial failure."""
