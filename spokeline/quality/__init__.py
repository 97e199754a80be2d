"""Data quality checks for the sources, and monitoring for stalled or drifting feeds."""
