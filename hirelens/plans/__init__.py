"""Multi-step pipelines that load and update the warehouse."""
