"""Persisted tables that are updated incrementally rather than rebuilt on every run."""
