"""Models trained on the shop's own data to cover cases that rule-based logic misses."""
