"""Shared column expressions that define blank values, months, rates and open status consistently across jobs."""
