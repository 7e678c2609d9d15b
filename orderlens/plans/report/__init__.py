"""The declined-orders report, its publishing job and supporting views."""
