"""Geospatial analysis of payment locations and client movement."""
