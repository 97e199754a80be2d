"""Readers for stored tables, feed documents and geospatial files, plus the jobs' output tables."""
