"""Customer impact of payment declines, and retention of the affected customers."""
