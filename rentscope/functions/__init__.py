"""Column helpers shared by all queries (rounding, day counts, bins, flags, labels)."""
