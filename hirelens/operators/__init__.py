"""Domain-agnostic DataFrame operators that preserve parallelism on skewed data."""
