"""Analyses for bike-share network planning and operations."""
