"""Data quality checks that detect problems in the feeds before they affect a report."""
