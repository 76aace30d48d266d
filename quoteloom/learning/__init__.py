"""Spark ML models. Each is trained on data pooled across all keys rather than per key."""
