"""Storage layer for results: Parquet tables updated only through atomic, validated loads."""
