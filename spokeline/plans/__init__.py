"""Batch jobs that write to the warehouse. Each can be safely interrupted and rerun."""
