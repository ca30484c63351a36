"""Structured Streaming jobs over the cash-posting and ticket change feeds."""
