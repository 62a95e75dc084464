"""Column-level functions: dates and durations, coercions, labels and hashing."""
