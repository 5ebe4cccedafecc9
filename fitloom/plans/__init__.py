"""Reusable Spark execution patterns: ordered scans, skew-resistant joins, training passes and size-checked collects."""
