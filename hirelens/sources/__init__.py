"""Readers that load raw recruiting tables and extracts with their declared schemas."""
