"""Models trained on the shop's historical data. Each takes a cutoff and never uses data after it."""
