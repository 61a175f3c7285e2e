"""Structured Streaming jobs: revision upserts, alert cooldown with state, daily alert digest."""
