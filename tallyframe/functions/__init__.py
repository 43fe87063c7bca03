"""Column expressions: fiscal calendar, flags, labels, keys and safe arithmetic."""
