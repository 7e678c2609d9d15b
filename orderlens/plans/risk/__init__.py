"""Fraud score evaluation and candidate fraud detection features."""
