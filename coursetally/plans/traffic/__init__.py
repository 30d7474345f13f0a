"""Traffic patterns and active user metrics."""
