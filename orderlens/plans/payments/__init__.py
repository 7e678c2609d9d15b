"""Analyses of order settlement, decline retries and payment method performance."""
