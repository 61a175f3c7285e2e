"""Runnable jobs: each reads a folder of stored tables and composes operators into one plan."""
