"""Revision history and point-in-time lookups for provider data that upserts overwrite."""
