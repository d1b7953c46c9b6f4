"""Column expressions for timestamps, period labels, measures, quality flags, IDs and sort keys."""
