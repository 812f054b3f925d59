"""Executive and operational reports built on the marts and their definitions."""
